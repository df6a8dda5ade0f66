"""DuckDB reference queries that the tests compare `models` results against."""

STG_CREATORS_SQL = (
    "SELECT channel_id, handle, title AS channel_title, loaded_at FROM raw_creators"
)

STG_POSTS_SQL = """
SELECT * EXCLUDE (loaded_at), strftime(published_at, '%Y/%m') AS year_month, loaded_at
FROM raw_posts WHERE year_month IS NOT NULL"""


def creators_posts(creators: str = "raw_creators", posts: str = "raw_posts") -> str:
    """Return SQL for the intermediate model over the given raw tables."""
    return f"""
SELECT handle, channel.title AS channel_title, video_id, video.title, published_at,
       strftime(published_at, '%Y/%m') AS year_month, views, likes, tags
FROM {creators} channel JOIN {posts} video USING (channel_id) WHERE year_month IS NOT NULL"""


def top_posts_sql(posts: str, measure: str) -> str:
    """Return SQL for a top posts mart over the intermediate model query `posts`."""
    return f"""
SELECT handle, title, {measure}, published_at,
       rank() OVER (PARTITION BY handle ORDER BY {measure} DESC NULLS FIRST)::INTEGER AS rank
FROM ({posts}) QUALIFY rank <= 3"""


def posts_per_month(posts: str) -> str:
    """Return SQL for the monthly post counts mart over the intermediate model query `posts`."""
    return f"""
SELECT handle, year_month, count(video_id) AS publicacoes
FROM (SELECT DISTINCT handle, unnest((SELECT list(DISTINCT year_month) FROM ({posts}))) AS year_month FROM ({posts}))
LEFT JOIN ({posts}) USING (handle, year_month) GROUP BY ALL"""


def top_tags(posts: str) -> str:
    """Return SQL for the top tags mart over the intermediate model query `posts`."""
    return f"""
SELECT handle, tag, count(*) AS total, rank() OVER (PARTITION BY handle ORDER BY total DESC)::INTEGER AS rank
FROM (SELECT handle, lower(trim(unnest(tags), ' ')) AS tag FROM ({posts}))
GROUP BY handle, tag QUALIFY rank <= 3"""


INT_CREATORS_POSTS_SQL = creators_posts()

MART_TOP_POSTS_LIKES_SQL = top_posts_sql(INT_CREATORS_POSTS_SQL, "likes")

MART_TOP_POSTS_VIEWS_SQL = top_posts_sql(INT_CREATORS_POSTS_SQL, "views")

MART_POSTS_PER_MONTH_SQL = posts_per_month(INT_CREATORS_POSTS_SQL)

MART_TOP_TAGS_SQL = top_tags(INT_CREATORS_POSTS_SQL)

# Each model's layer, query, unique columns and additional not-null columns.
_MODELS = {
    "stg_creators": ("staging", STG_CREATORS_SQL, ["channel_id", "handle"], []),
    "stg_posts": (
        "staging",
        STG_POSTS_SQL,
        ["video_id"],
        ["channel_id", "published_at", "views", "likes"],
    ),
    "int_creators_posts": (
        "intermediate",
        INT_CREATORS_POSTS_SQL,
        ["video_id"],
        ["handle", "views", "likes"],
    ),
    "mart_top_posts_likes": ("mart", MART_TOP_POSTS_LIKES_SQL, [], ["handle", "rank"]),
    "mart_top_posts_views": ("mart", MART_TOP_POSTS_VIEWS_SQL, [], ["handle", "rank"]),
    "mart_posts_per_month": (
        "mart",
        MART_POSTS_PER_MONTH_SQL,
        [],
        ["handle", "year_month", "publicacoes"],
    ),
    "mart_top_tags": ("mart", MART_TOP_TAGS_SQL, [], ["handle", "tag"]),
}

_FAILURE_QUERIES = {
    "unique": "FROM ({rows}) WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1",
    "not_null": "FROM ({rows}) WHERE {column} IS NULL",
}

BUILD_MODEL_LAYERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{model_name}' AS model, '{layer}' AS layer, if(layer = 'mart', 'table', 'view') AS kind, "
    f"(SELECT count(*) FROM ({query})) AS row_count"
    for model_name, (layer, query, _, _) in _MODELS.items()
)

MODEL_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{model_name}' AS model, '{column}' AS column_name, '{check}' AS test, count(*) AS failures, "
    f"failures = 0 AS passed FROM (SELECT 1 {_FAILURE_QUERIES[check].format(rows=query, column=column)})"
    for model_name, (_, query, unique_columns, not_null_columns) in _MODELS.items()
    for check, columns in [
        ("unique", unique_columns),
        ("not_null", unique_columns + not_null_columns),
    ]
    for column in columns
)
