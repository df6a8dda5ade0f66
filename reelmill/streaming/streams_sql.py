"""DuckDB reference queries for the final state of each streaming sink, used as expected results in tests."""

from reelmill.plans.backlog_sql import UPSERT_POST_READINGS_SQL
from reelmill.plans.refresh_sql import REFRESH_RAW_POSTS_SQL
from reelmill.sources.sources_sql import POST_RECORDS, READINGS

STREAM_INGEST_POSTS_SQL = f"""
SELECT file_name, count(*) - count(corrupt_record) AS posts, count(corrupt_record) AS corrupt_lines,
       sum(coalesce(views, 0))::BIGINT AS views, max(published_at) AS last_published_at
FROM {POST_RECORDS} GROUP BY file_name"""

STREAM_POSTS_PER_MONTH_SQL = """
SELECT user_id, strftime(published_at, '%Y/%m') AS mes, count(*) AS publicacoes,
       sum(coalesce(views, 0))::BIGINT AS views
FROM posts_creator JOIN users_yt ON yt_user = user_id GROUP BY ALL"""

STREAM_UPSERT_POSTS_SQL = UPSERT_POST_READINGS_SQL

STREAM_TOP_POSTS_VIEWS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY channel_id ORDER BY views DESC)::INTEGER AS rank
FROM (
    SELECT video_id, first(channel_id ORDER BY nth) AS channel_id, first(title ORDER BY nth) AS title,
           last(views ORDER BY nth) FILTER (views IS NOT NULL) AS views
    FROM {READINGS} GROUP BY video_id)
WHERE views IS NOT NULL QUALIFY rank <= 3"""

STREAM_VIEW_MILESTONES_SQL = f"""
SELECT video_id, milestone, read_at AS reached_at, views
FROM (SELECT *, unnest([1000, 10000, 100000, 1000000])::BIGINT AS milestone FROM {READINGS})
WHERE views >= milestone QUALIFY nth = min(nth) OVER (PARTITION BY video_id, milestone)"""

STREAM_REFRESH_RESPONSES_SQL = REFRESH_RAW_POSTS_SQL

STREAM_FETCH_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, endpoint, count(*) AS responses,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (status = 200 AND (body IS NULL OR NOT json_valid(body))) AS malformed,
       (failed + malformed) / responses AS error_rate
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY window_start, endpoint"""
