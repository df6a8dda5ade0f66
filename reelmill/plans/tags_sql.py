"""DuckDB reference queries used to verify the results of `tags` in tests."""

from reelmill.sources.sources_sql import TAGGED_POSTS

TAG_PERFORMANCE_SQL = f"""
SELECT tag, count(*) AS posts, count(DISTINCT yt_user) AS authors, sum(views)::BIGINT AS views,
       avg(lift) AS mean_lift
FROM (
    SELECT yt_user, views, lift, unnest(tags) AS tag
    FROM (
        SELECT *, views / nullif(avg(views) OVER (PARTITION BY yt_user), 0) AS lift
        FROM {TAGGED_POSTS} WHERE yt_user IS NOT NULL AND views IS NOT NULL))
GROUP BY tag"""

TRENDING_TAGS_SQL = f"""
WITH reach AS (
    SELECT month, tag, count(DISTINCT yt_user) AS authors
    FROM (SELECT yt_user, date_trunc('month', published_at) AS month, unnest(tags) AS tag FROM {TAGGED_POSTS})
    WHERE month IS NOT NULL GROUP BY ALL)
SELECT strftime(a.month, '%Y/%m') AS year_month, a.tag, a.authors, a.authors - coalesce(b.authors, 0) AS gain,
       rank() OVER (PARTITION BY a.month ORDER BY gain DESC)::INTEGER AS rank
FROM reach a LEFT JOIN reach b ON b.tag = a.tag AND b.month + INTERVAL 1 MONTH = a.month
WHERE gain > 0 QUALIFY rank <= 10"""

FREQUENT_TAG_SETS_SQL = f"""
WITH RECURSIVE tagged AS MATERIALIZED (
    SELECT row_number() OVER () AS post, count(*) OVER () AS n, tags FROM {TAGGED_POSTS} WHERE len(tags) > 0),
uses AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY tag) AS support FROM (SELECT post, n, unnest(tags) AS tag FROM tagged)
    QUALIFY support >= greatest(5, n / 1000)),
contained AS (
    SELECT post, n, [tag] AS tags, support / n AS by_chance FROM uses
    UNION ALL
    SELECT post, n, list_append(tags, tag), by_chance * support / n
    FROM contained JOIN uses USING (post, n) WHERE len(tags) < 4 AND tag > tags[-1]
    QUALIFY count(*) OVER (PARTITION BY tags, tag) >= greatest(5, n / 1000))
SELECT tags, count(*) AS posts, posts / n / max(by_chance) AS lift
FROM contained WHERE len(tags) > 1 GROUP BY tags, n"""

SIMILAR_CREATORS_SQL = f"""
WITH uses AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY yt_user) AS size
    FROM (SELECT DISTINCT yt_user, unnest(tags) AS tag FROM {TAGGED_POSTS}) QUALIFY size >= 10)
SELECT a.yt_user AS user_a, b.yt_user AS user_b, count(*) AS shared_tags,
       shared_tags / (a.size + b.size - shared_tags) AS similarity
FROM uses a JOIN uses b ON a.tag = b.tag AND a.yt_user < b.yt_user
GROUP BY user_a, user_b, a.size, b.size HAVING similarity >= 0.5"""
