"""DuckDB reference query that the tests use to verify the result of `daily`."""

from reelmill.plans.models_sql import (
    creators_posts,
    posts_per_month,
    top_posts_sql,
    top_tags,
)
from reelmill.plans.refresh_sql import REFRESH_RAW_CREATORS_SQL, REFRESH_RAW_POSTS_SQL

DAILY_REFRESH_TO_MARTS_SQL = f"""
WITH refreshed AS MATERIALIZED ({creators_posts(f"({REFRESH_RAW_CREATORS_SQL})", f"({REFRESH_RAW_POSTS_SQL})")})
SELECT 'mart_top_posts_likes' AS mart, handle, title AS item, likes AS amount, rank
FROM ({top_posts_sql("FROM refreshed", "likes")})
UNION ALL
SELECT 'mart_top_posts_views', handle, title, views, rank FROM ({top_posts_sql("FROM refreshed", "views")})
UNION ALL
SELECT 'mart_posts_per_month', *, NULL FROM ({posts_per_month("FROM refreshed")})
UNION ALL
SELECT 'mart_top_tags', * FROM ({top_tags("FROM refreshed")})"""
