"""DuckDB reference queries that the tests use to verify `export`."""

from reelmill.plans.analysis_sql import top_recent_posts
from reelmill.sources.sources_sql import (
    PAGE_HTML,
    PAGE_RECORDS,
    POST_RECORDS,
    json_records_sql,
)

USER_ID_IN_HTML = r"""coalesce(
    nullif(regexp_extract(html, 'videos\.example/@([\pL\pN_.-]+)', 1), ''),
    nullif(regexp_extract(html, 'videos\.example/user/([\pL\pN_.-]+)', 1), ''))"""

INGEST_WIKI_PAGES_SQL = f"SELECT * FROM {PAGE_RECORDS}"

INGEST_POSTS_SQL = f"SELECT * EXCLUDE (file_name) FROM {POST_RECORDS}"

RESOLVE_USER_IDS_SQL = f"""
SELECT {USER_ID_IN_HTML} AS user_id, wiki_page FROM {PAGE_RECORDS} LEFT JOIN {PAGE_HTML} USING (wiki_page)"""

EXPORT_FILES_TO_TOP_POSTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{metric}' AS metric, user_id, title, {metric} AS amount, rank "
    f"FROM ({top_recent_posts(metric, POST_RECORDS, f'({RESOLVE_USER_IDS_SQL})')})"
    for metric in ("likes", "views")
)

POST_FILE_SCHEMA_PROFILE_SQL = f"""
SELECT field,
       CASE json_type(doc, '/' || field)
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
           WHEN 'VARCHAR' THEN 'string' ELSE lower(json_type(doc, '/' || field)) END AS json_type,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM (SELECT file_name, doc, unnest(json_keys(doc)) AS field FROM {json_records_sql("post_lines")})
GROUP BY ALL"""
