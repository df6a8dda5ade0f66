"""DuckDB reference queries that the tests use to verify the results of `backlog`."""

from reelmill.plans.models_sql import creators_posts, top_tags
from reelmill.plans.refresh_sql import merged_posts_sql
from reelmill.sources.sources_sql import READINGS

UPSERT_POST_READINGS_SQL = merged_posts_sql(
    f"(SELECT *, read_at AS loaded_at FROM {READINGS})"
)

REFRESH_CHANGE_FEED_SQL = f"""
SELECT r.video_id,
       CASE WHEN s.video_id IS NULL THEN 'insert'
            WHEN r.views IS DISTINCT FROM s.views OR r.likes IS DISTINCT FROM s.likes
              OR r.tags IS DISTINCT FROM s.tags THEN 'update'
            ELSE 'unchanged' END AS change,
       s.views AS old_views, r.views AS new_views, s.likes AS old_likes, r.likes AS new_likes,
       s.video_id IS NOT NULL AND r.tags IS DISTINCT FROM s.tags AS tags_changed
FROM {READINGS} r LEFT JOIN raw_posts s ON s.video_id = r.video_id WHERE is_last"""

READING_CONSTRAINT_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT reading_id, '{column}' AS column_name, {column.endswith('_id')} AS blocking "
    f"FROM post_readings WHERE {column} IS NULL"
    for column in ("video_id", "channel_id", "published_at", "views", "likes")
)

INCREMENTAL_MART_TOP_TAGS_SQL = top_tags(
    creators_posts(posts=f"({UPSERT_POST_READINGS_SQL})")
)
