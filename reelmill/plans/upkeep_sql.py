"""DuckDB reference queries used to verify the results of `upkeep` in tests."""

from reelmill.plans.models_sql import (
    creators_posts,
    posts_per_month,
    top_posts_sql,
    top_tags,
)
from reelmill.plans.refresh_sql import REFRESH_RAW_CREATORS_SQL, REFRESH_RAW_POSTS_SQL
from reelmill.sources.sources_sql import CHANNELS
from reelmill.sources.tables import SCHEMAS

SWITCH_OFF_CREATORS_SQL = f"""
SELECT * REPLACE (if(active AND ltrim(handle, '@') IN (
    SELECT handle FROM {CHANNELS} GROUP BY handle
    HAVING list(channel_id IS NULL ORDER BY run_date DESC)[1:2] = [true, true]), false, active) AS active)
FROM watchlist"""

ARCHIVE_UNFOLLOWED_CREATORS_SQL = f"""
WITH creators AS MATERIALIZED (
    SELECT *, handle NOT IN (SELECT ltrim(handle, '@') FROM watchlist WHERE active) AS archived FROM raw_creators),
staying AS MATERIALIZED ({creators_posts("(FROM creators WHERE NOT archived)")}),
marts AS (
    SELECT handle FROM ({top_posts_sql("FROM staying", "likes")})
    UNION ALL SELECT handle FROM ({top_posts_sql("FROM staying", "views")})
    UNION ALL SELECT handle FROM ({posts_per_month("FROM staying")})
    UNION ALL SELECT handle FROM ({top_tags("FROM staying")}))
SELECT handle, archived, count(video_id) FILTER (NOT archived) AS live_posts,
       count(video_id) FILTER (archived) AS archived_posts,
       (SELECT count(*) FROM marts WHERE marts.handle = creators.handle) AS mart_rows
FROM creators LEFT JOIN raw_posts USING (channel_id) GROUP BY handle, archived"""

RAW_LENGTH_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_length, count({column}) AS checked,
       max(length({column}))::INTEGER AS longest, count(*) FILTER (length({column}) > {limit}) AS too_long
FROM ({source_sql})"""
    for table, source_sql, limits in [
        (
            "raw_creators",
            REFRESH_RAW_CREATORS_SQL,
            {"handle": 100, "channel_id": 100, "title": 255},
        ),
        ("raw_posts", REFRESH_RAW_POSTS_SQL, {"video_id": 100, "channel_id": 100}),
    ]
    for column, limit in limits.items()
)

MIGRATE_TABLE_FORMAT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, 'orc' AS format, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count FROM {table}"""
    for table in ("posts_creator", "users_yt", "watchlist", "raw_creators", "raw_posts")
    for column, _ in map(str.split, SCHEMAS[table].split(","))
)
