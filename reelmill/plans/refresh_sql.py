"""DuckDB reference queries that the tests compare `refresh` results against."""

from reelmill.sources.sources_sql import CHANNELS, LATEST_STATS, LISTED_VIDEOS

_FOLLOWED = f"(SELECT * FROM {CHANNELS} WHERE handle IN (SELECT ltrim(handle, '@') FROM watchlist WHERE active))"

_LOADED = f"""(
SELECT run_date, video_id, channel_id, title, published_at, coalesce(views, 0) AS views,
       coalesce(likes, 0) AS likes, coalesce(tags, []) AS tags, fetched_at AS loaded_at,
       row_number() OVER (PARTITION BY video_id ORDER BY run_date, fetched_at, response_id, item_no) AS nth,
       nth = count(*) OVER (PARTITION BY video_id) AS is_last
FROM {LISTED_VIDEOS} SEMI JOIN {_FOLLOWED} USING (run_date, playlist_id)
LEFT JOIN {LATEST_STATS} USING (run_date, video_id)
WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND published_at IS NOT NULL)"""


def merged_posts_sql(observations: str) -> str:
    """Return SQL for the posts table after merging `observations`, sequenced per video by `nth` and `is_last`."""
    return f"""
WITH observed AS MATERIALIZED {observations},
described AS (
    SELECT video_id, channel_id, title, published_at FROM raw_posts
    UNION ALL
    SELECT video_id, channel_id, title, published_at FROM observed ANTI JOIN raw_posts USING (video_id)
    WHERE nth = 1),
counted AS (
    SELECT video_id, views, likes, tags, loaded_at FROM observed WHERE is_last
    UNION ALL
    SELECT video_id, views, likes, tags, loaded_at FROM raw_posts ANTI JOIN observed USING (video_id))
SELECT * FROM described JOIN counted USING (video_id)"""


REFRESH_RAW_CREATORS_SQL = f"""
WITH candidates AS MATERIALIZED (
    SELECT handle, channel_id, title, fetched_at AS loaded_at FROM {_FOLLOWED} WHERE channel_id IS NOT NULL
    QUALIFY run_date = max(run_date) OVER (PARTITION BY handle)),
accepted AS (
    SELECT * FROM candidates c
    WHERE NOT EXISTS (FROM raw_creators s WHERE s.channel_id = c.channel_id AND s.handle <> c.handle)
      AND (c.channel_id IN (SELECT channel_id FROM raw_creators)
           OR NOT EXISTS (FROM candidates o WHERE o.channel_id = c.channel_id AND o.handle < c.handle)))
SELECT * FROM accepted UNION ALL SELECT * FROM raw_creators ANTI JOIN accepted USING (handle)"""

REFRESH_RAW_POSTS_SQL = merged_posts_sql(_LOADED)

REFRESH_RESUME_AFTER_STOP_SQL = f"""
WITH states AS MATERIALIZED (
    SELECT run_date, video_id, views, nth FROM {_LOADED}
    UNION ALL
    SELECT DATE '0001-01-01', video_id, coalesce(views, 0), 0 FROM raw_posts),
runs AS (SELECT DISTINCT run_date FROM api_responses),
videos AS (
    SELECT runs.run_date, video_id, min(states.run_date) AS first_run, max(states.run_date) AS last_run,
           arg_max(views, nth) AS views
    FROM runs LEFT JOIN states ON states.run_date <= runs.run_date GROUP BY ALL)
SELECT run_date, count(*) FILTER (first_run = run_date) AS inserted,
       count(*) FILTER (first_run < run_date AND last_run = run_date) AS updated,
       count(video_id) AS posts, coalesce(sum(views), 0)::BIGINT AS total_views
FROM videos GROUP BY run_date"""

REFRESH_COUNTER_LOSSES_SQL = f"""
SELECT video_id, stored.channel_id, stored.views AS stored_views, loaded.views AS loaded_views, run_date
FROM raw_posts stored JOIN {_LOADED} loaded USING (video_id) WHERE is_last AND loaded_views < stored_views"""
