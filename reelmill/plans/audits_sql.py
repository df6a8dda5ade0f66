"""DuckDB reference queries that the tests use to verify the results of `audits`."""

from reelmill.sources.sources_sql import SUCCESSFUL_RESPONSES, PLAYLIST_ITEMS

DUPLICATE_USER_IDS_SQL = """
SELECT *, posts * (listings - 1) AS extra_rows
FROM (
    SELECT user_id, count(*) AS listings, list_sort(list_distinct(list(wiki_page))) AS wiki_pages,
           (SELECT count(*) FROM posts_creator WHERE yt_user = user_id) AS posts
    FROM users_yt WHERE user_id IS NOT NULL GROUP BY user_id HAVING listings > 1)"""

AUTHOR_MATCH_SUGGESTIONS_SQL = """
SELECT yt_user, min(user_id) AS user_id, count(DISTINCT user_id) AS candidates, posts
FROM (
    SELECT yt_user, count(*) AS posts FROM posts_creator ANTI JOIN users_yt ON user_id = yt_user GROUP BY ALL)
JOIN users_yt ON lower(rtrim(trim(user_id, ' '), '.')) = lower(rtrim(trim(yt_user, ' '), '.'))
GROUP BY yt_user, posts"""

ORPHAN_POST_CHANNELS_SQL = """
SELECT channel_id, count(*) AS posts, count(published_at) AS dated_posts,
       sum(coalesce(views, 0))::BIGINT AS views, max(loaded_at) AS last_loaded_at
FROM raw_posts ANTI JOIN raw_creators USING (channel_id) GROUP BY channel_id"""

WATCHLIST_FRESHNESS_AUDIT_SQL = """
WITH handles AS (
    SELECT handle, (SELECT max(loaded_at) - INTERVAL 24 HOUR FROM raw_creators) AS fresh_from
    FROM (SELECT handle FROM raw_creators UNION SELECT ltrim(handle, '@') FROM watchlist))
SELECT handle,
       CASE WHEN handle NOT IN (SELECT ltrim(handle, '@') FROM watchlist) THEN 'unlisted'
            WHEN handle NOT IN (SELECT ltrim(handle, '@') FROM watchlist WHERE active) THEN 'inactive'
            WHEN c.channel_id IS NULL THEN 'never_loaded'
            WHEN c.loaded_at IS NULL OR c.loaded_at < fresh_from THEN 'stale' ELSE 'fresh' END AS status,
       c.loaded_at,
       (SELECT count(*) FROM raw_posts p WHERE p.channel_id = c.channel_id) AS posts,
       (SELECT count(*) FROM raw_posts p
        WHERE p.channel_id = c.channel_id AND (p.loaded_at IS NULL OR p.loaded_at < fresh_from)) AS stale_posts
FROM handles LEFT JOIN raw_creators c USING (handle)"""

VANISHED_VIDEOS_SQL = f"""
WITH items AS MATERIALIZED {PLAYLIST_ITEMS}
SELECT video_id, channel_id, title, last_run
FROM raw_posts p JOIN (SELECT channel_id, max(run_date) AS last_run FROM items GROUP BY ALL) USING (channel_id)
WHERE NOT EXISTS (FROM items WHERE items.video_id = p.video_id AND run_date = last_run)"""

WATCHLIST_CANDIDATES_SQL = """
SELECT yt_user AS user_id, count(*) AS posts, sum(coalesce(views, 0))::BIGINT AS views,
       max(published_at) AS last_published_at
FROM posts_creator
WHERE yt_user IN (SELECT user_id FROM users_yt)
  AND lower(yt_user) NOT IN (SELECT lower(ltrim(handle, '@')) FROM watchlist)
GROUP BY yt_user"""

CREATOR_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT handle, channel_id FROM raw_creators
    UNION
    SELECT request_key, body ->> '$.items[0].id' AS id FROM {SUCCESSFUL_RESPONSES}
    WHERE endpoint = 'channel' AND id IS NOT NULL),
connected AS (
    SELECT handle, handle AS other FROM links
    UNION
    SELECT connected.handle, b.handle
    FROM connected JOIN links a ON a.handle = other JOIN links b ON b.channel_id = a.channel_id)
SELECT connected.handle, min(other) AS group_handle, count(DISTINCT other) AS handles,
       count(DISTINCT channel_id) AS channels
FROM connected JOIN links ON links.handle = other GROUP BY ALL"""

REPEATED_EXPORT_POSTS_SQL = """
SELECT yt_user, count(*) FILTER (nth = 2) AS posts, count(*) AS extra_rows,
       coalesce(sum(views), 0)::BIGINT AS extra_views
FROM (
    SELECT *, if(title IS NULL OR published_at IS NULL,
                 row_number() OVER (PARTITION BY yt_user, title, published_at, likes, views, tags),
                 row_number() OVER (PARTITION BY yt_user, title, published_at ORDER BY views DESC NULLS LAST)) AS nth
    FROM posts_creator WHERE yt_user IS NOT NULL)
WHERE nth > 1 GROUP BY yt_user"""

EXPORT_REFRESH_RECONCILIATION_SQL = """
SELECT handle, strftime(published_at, '%Y/%m') AS year_month, count(*) FILTER (exported) AS exported_posts,
       count(*) FILTER (NOT exported) AS stored_posts
FROM (
    SELECT handle, published_at, true AS exported FROM posts_creator JOIN raw_creators ON yt_user = handle
    UNION ALL
    SELECT handle, published_at, false FROM raw_posts JOIN raw_creators USING (channel_id))
WHERE date_trunc('month', published_at)
        BETWEEN (SELECT date_trunc('month', min(published_at)) FROM raw_posts)
            AND (SELECT max(published_at) FROM raw_posts)
  AND date_trunc('month', published_at)
        BETWEEN (SELECT date_trunc('month', min(published_at)) FROM posts_creator)
            AND (SELECT max(published_at) FROM posts_creator)
GROUP BY ALL HAVING exported_posts <> stored_posts"""
