"""DuckDB subqueries that parse the sources, shared by the reference queries used in tests."""


def integer(expr: str) -> str:
    """Return SQL that parses the string expression `expr` as a 64-bit integer, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


def json_records_sql(table: str) -> str:
    """Return SQL selecting the non-blank lines of `table`, with `doc` set when the line is a JSON object."""
    return rf"""(
SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc
FROM {table} WHERE regexp_matches(line, '\S'))"""


PAGE_RECORDS = f"""(
SELECT doc ->> '$.wiki_page' AS wiki_page, CASE WHEN doc IS NULL THEN line END AS corrupt_record
FROM {json_records_sql("wiki_lines")})"""

POST_RECORDS = f"""(
SELECT doc ->> '$.yt_user' AS yt_user, doc ->> '$.title' AS title,
       make_timestamp(trunc(try_cast(doc ->> '$.published_at' AS DOUBLE))::BIGINT * 1000000) AS published_at,
       {integer("doc ->> '$.likes'")} AS likes, {integer("doc ->> '$.views'")} AS views,
       CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN doc ->> '$.tags[*]' END AS tags,
       CASE WHEN doc IS NULL THEN line END AS corrupt_record, file_name
FROM {json_records_sql("post_lines")})"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^,]*)'

PROPOSALS = f"""(
SELECT line_id, nullif(fields[1], '') AS handle, nullif(fields[2], '') AS name
FROM (
    SELECT line_id,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN [regexp_extract(line, '^{_CSV_FIELD}', 1),
                          regexp_extract(line || ',', '^{_CSV_FIELD},{_CSV_FIELD}', 2)]] AS fields
    FROM watchlist_lines WHERE trim(line) <> '' AND line <> 'handle,name'))"""

PAGE_HTML = """(
SELECT wiki_page,
       CASE WHEN json_valid(body) THEN
           CASE WHEN NOT json_exists(body, '$.error') THEN body ->> '/parse/text/*' END END AS html
FROM wiki_responses
QUALIFY row_number() OVER (PARTITION BY wiki_page ORDER BY fetched_at DESC, response_id DESC) = 1)"""

SUCCESSFUL_RESPONSES = """(
SELECT * FROM (SELECT DISTINCT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_responses)
WHERE status = 200 AND body IS NOT NULL)"""

_LATEST_RESPONSES = f"""(
SELECT * FROM {SUCCESSFUL_RESPONSES}
QUALIFY row_number() OVER (
    PARTITION BY run_date, endpoint, request_key ORDER BY fetched_at DESC, response_id DESC) = 1)"""

CHANNELS = f"""(
SELECT c.run_date, c.request_key AS handle, c.body ->> '$.items[0].id' AS channel_id,
       c.body ->> '$.items[0].snippet.title' AS title,
       coalesce(c.body ->> '$.items[0].snippet.description', '') AS description,
       u.body ->> '$.items[0].contentDetails.relatedPlaylists.uploads' AS playlist_id, c.fetched_at
FROM {_LATEST_RESPONSES} c
LEFT JOIN {_LATEST_RESPONSES} u
    ON u.endpoint = 'uploads' AND u.run_date = c.run_date AND u.request_key = (c.body ->> '$.items[0].id')
WHERE c.endpoint = 'channel')"""

_ITEMS = f"""(
SELECT response_id, run_date, endpoint, request_key, fetched_at,
       unnest(body -> '$.items[*]') AS item, generate_subscripts(body -> '$.items[*]', 1)::INTEGER AS item_no
FROM {SUCCESSFUL_RESPONSES})"""

PLAYLIST_ITEMS = f"""(
SELECT response_id, item_no, run_date, request_key AS playlist_id, fetched_at,
       item ->> '$.snippet.resourceId.videoId' AS video_id, item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.snippet.title' AS title, item ->> '$.snippet.publishedAt' AS published_text,
       try_cast(published_text AS TIMESTAMP) AS published_at
FROM {_ITEMS} WHERE endpoint = 'playlist')"""

LISTED_VIDEOS = (
    f"(SELECT * FROM {PLAYLIST_ITEMS} WHERE published_text >= '2026-01-01T00:00:00Z')"
)

STATS_ITEMS = f"""(
SELECT response_id, item_no, run_date, item ->> '$.id' AS video_id,
       coalesce({integer("item ->> '$.statistics.viewCount'")}, 0) AS views,
       coalesce({integer("item ->> '$.statistics.likeCount'")}, 0) AS likes,
       coalesce(item ->> '$.snippet.tags[*]', []) AS tags, fetched_at
FROM {_ITEMS} WHERE endpoint = 'stats')"""

LATEST_STATS = f"""(
SELECT run_date, video_id, views, likes, tags FROM {STATS_ITEMS}
QUALIFY row_number() OVER (
    PARTITION BY run_date, video_id ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1)"""

READINGS = """(
SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY read_at, reading_id) AS nth,
       nth = count(*) OVER (PARTITION BY video_id) AS is_last
FROM (SELECT DISTINCT * FROM post_readings WHERE video_id IS NOT NULL AND channel_id IS NOT NULL))"""

TAGGED_POSTS = """(
SELECT * REPLACE (list_distinct([lower(trim(tag, ' ')) FOR tag IN tags IF trim(tag, ' ') <> '']) AS tags)
FROM posts_creator)"""
