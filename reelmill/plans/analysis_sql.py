"""DuckDB reference queries that the tests use to verify the results of `analysis`."""


def _recent_posts_sql(posts: str, users: str) -> str:
    return f"""(
SELECT * FROM (
    SELECT *, (SELECT max(published_at) FROM {posts}) AS latest FROM {posts} JOIN {users} ON yt_user = user_id)
WHERE date_diff('month', published_at, latest) < 6
   OR date_diff('month', published_at, latest) = 6 AND (
          day(published_at) >= day(latest)
          OR published_at::DATE = last_day(published_at) AND latest::DATE = last_day(latest)))"""


def top_recent_posts(
    measure: str, posts: str = "posts_creator", users: str = "users_yt"
) -> str:
    """Build the query for each creator's top recent posts by `measure`."""
    return f"""
SELECT user_id, title, {measure},
       rank() OVER (PARTITION BY user_id ORDER BY {measure} DESC NULLS LAST)::INTEGER AS rank
FROM {_recent_posts_sql(posts, users)} QUALIFY rank <= 3"""


RECENT_POST_COUNT_SQL = f"""
SELECT (SELECT max(published_at) FROM posts_creator) AS reference_time, count(*) AS recent_posts
FROM {_recent_posts_sql("posts_creator", "users_yt")}"""

TOP_POSTS_BY_LIKES_6M_SQL = top_recent_posts("likes")

TOP_POSTS_BY_VIEWS_6M_SQL = top_recent_posts("views")

UNRESOLVED_AUTHORS_SQL = """
SELECT DISTINCT yt_user FROM posts_creator WHERE NOT EXISTS (FROM users_yt WHERE user_id = yt_user)"""

POSTS_PER_MONTH_SQL = """
SELECT user_id, strftime(published_at, '%Y/%m') AS mes, count(*) AS publicacoes
FROM posts_creator JOIN users_yt ON yt_user = user_id GROUP BY ALL"""

POSTS_PER_MONTH_DENSE_SQL = f"""
SELECT user_id, mes, coalesce(publicacoes, 0) AS publicacoes
FROM (
    SELECT user_id, strftime(unnest((
        SELECT generate_series(date_trunc('month', min(published_at)), max(published_at), INTERVAL 1 MONTH)
        FROM posts_creator)), '%Y/%m') AS mes
    FROM users_yt WHERE user_id IS NOT NULL)
LEFT JOIN ({POSTS_PER_MONTH_SQL}) USING (user_id, mes)"""

POSTS_PER_MONTH_PIVOT_SQL = f"""
SELECT user_id, min(mes) AS first_month, list(cell ORDER BY mes) AS counts
FROM (SELECT user_id, mes, sum(publicacoes)::BIGINT AS cell FROM ({POSTS_PER_MONTH_DENSE_SQL}) GROUP BY ALL)
GROUP BY user_id"""

TOP_TAGS_PER_USER_SQL = """
SELECT user_id, tag, count(*) AS qtd, rank() OVER (PARTITION BY user_id ORDER BY qtd DESC)::INTEGER AS rank
FROM (SELECT user_id, lower(trim(unnest(tags), ' ')) AS tag FROM posts_creator JOIN users_yt ON yt_user = user_id)
GROUP BY user_id, tag QUALIFY rank <= 3"""

ANALYZE_CREATORS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, count(*) AS row_count, coalesce(sum({measure}), 0)::BIGINT AS total "
    f"FROM ({statement})"
    for name, measure, statement in [
        ("top_posts_by_likes_6m", "likes", TOP_POSTS_BY_LIKES_6M_SQL),
        ("top_posts_by_views_6m", "views", TOP_POSTS_BY_VIEWS_6M_SQL),
        ("unresolved_authors", "0", UNRESOLVED_AUTHORS_SQL),
        ("posts_per_month", "publicacoes", POSTS_PER_MONTH_SQL),
        ("posts_per_month_dense", "publicacoes", POSTS_PER_MONTH_DENSE_SQL),
        ("posts_per_month_pivot", "list_sum(counts)", POSTS_PER_MONTH_PIVOT_SQL),
        ("top_tags_per_user", "qtd", TOP_TAGS_PER_USER_SQL),
    ]
)
