"""DuckDB reference queries that the tests use to verify `extraction`."""

from reelmill.sources.sources_sql import (
    CHANNELS,
    SUCCESSFUL_RESPONSES,
    LATEST_STATS,
    LISTED_VIDEOS,
    PROPOSALS,
    STATS_ITEMS,
)

_NUMBERED_VIDEOS = f"""(
SELECT *, row_number() OVER (PARTITION BY run_date, playlist_id ORDER BY fetched_at, response_id, item_no) AS nth
FROM videos)"""

RESOLVE_CHANNELS_SQL = f"""
SELECT run_date, handle, channel_id, title, description, playlist_id AS uploads_id
FROM {CHANNELS} WHERE channel_id IS NOT NULL"""

PARSE_PLAYLIST_PAGES_SQL = f"""
SELECT response_id, item_no, run_date, video_id, channel_id, title, published_at FROM {LISTED_VIDEOS}"""

PARSE_VIDEO_STATS_SQL = f"SELECT * EXCLUDE (fetched_at) FROM {STATS_ITEMS}"

STATS_REQUEST_BATCHES_SQL = f"""
WITH videos AS (SELECT * FROM {LISTED_VIDEOS} WHERE video_id IS NOT NULL)
SELECT run_date, playlist_id, ceil(nth / 50)::INTEGER AS batch_no,
       string_agg(video_id, ',' ORDER BY nth) AS video_ids, count(*)::INTEGER AS id_count
FROM {_NUMBERED_VIDEOS} GROUP BY ALL"""

REFRESH_RUN_REPORT_SQL = f"""
SELECT w.run_date, w.handle, c.channel_id, coalesce(v.items, 0) AS videos,
       CASE WHEN c.handle IS NULL THEN 'not_reached' WHEN c.channel_id IS NULL THEN 'channel_not_found'
            WHEN c.playlist_id IS NULL THEN 'no_playlist' WHEN videos = 0 THEN 'no_videos'
            ELSE 'loaded' END AS outcome
FROM (
    SELECT handle, unnest((SELECT list(DISTINCT run_date) FROM api_responses)) AS run_date
    FROM watchlist WHERE active) w
LEFT JOIN {CHANNELS} c ON c.run_date = w.run_date AND c.handle = ltrim(w.handle, '@')
LEFT JOIN (SELECT run_date, playlist_id, count(*) AS items FROM {LISTED_VIDEOS} GROUP BY ALL) v
    ON v.run_date = c.run_date AND v.playlist_id = c.playlist_id"""

NEW_CREATOR_PREVIEW_SQL = f"""
WITH videos AS {LISTED_VIDEOS}
SELECT c.run_date, p.handle, v.nth::INTEGER AS sample_no, left(v.published_text, 10) AS published_day,
       left(v.title, 60) AS title, s.views, s.likes, coalesce(s.tags[1:3], []) AS tags
FROM (SELECT DISTINCT handle FROM {PROPOSALS}) p
JOIN {CHANNELS} c ON c.handle = ltrim(p.handle, '@')
JOIN {_NUMBERED_VIDEOS} v ON v.run_date = c.run_date AND v.playlist_id = c.playlist_id AND v.nth <= 2
LEFT JOIN {LATEST_STATS} s ON s.run_date = v.run_date AND s.video_id = v.video_id"""

PLAYLIST_PAGE_CHAINS_SQL = f"""
WITH RECURSIVE pages AS MATERIALIZED (
    SELECT response_id, run_date, request_key AS playlist_id, nullif(page_token, '') AS token,
           nullif(body ->> '$.nextPageToken', '') AS next_token,
           count(*) OVER (PARTITION BY run_date, request_key) AS pages
    FROM {SUCCESSFUL_RESPONSES} WHERE endpoint = 'playlist'),
follows AS MATERIALIZED (
    SELECT a.response_id AS earlier, b.response_id AS later, a.pages
    FROM pages a JOIN pages b
        ON a.run_date = b.run_date AND a.playlist_id = b.playlist_id AND a.next_token = b.token),
reached AS (
    SELECT response_id, 1 AS page_no FROM pages WHERE token IS NULL
    UNION
    SELECT later, page_no + 1 FROM reached JOIN follows ON earlier = response_id WHERE page_no < pages)
SELECT response_id, run_date, playlist_id, page_no,
       next_token IS NOT NULL AND response_id NOT IN (SELECT earlier FROM follows) AS next_missing
FROM pages LEFT JOIN (SELECT response_id, min(page_no) AS page_no FROM reached GROUP BY ALL) USING (response_id)"""

UNANSWERED_REQUESTS_SQL = f"""
WITH requests AS MATERIALIZED (
    SELECT run_date, endpoint, request_key, page_token, count(DISTINCT response_id) AS attempts,
           max(fetched_at) AS last_attempt_at, last(status ORDER BY fetched_at, response_id) AS last_status,
           count(DISTINCT response_id) FILTER (status = 200 AND json_valid(body)) AS answers
    FROM api_responses GROUP BY ALL),
batches AS (
    SELECT run_date, 'stats' AS endpoint, playlist_id AS request_key, video_ids, id_count,
           count(*) OVER (PARTITION BY run_date, playlist_id) AS batches,
           len([id FOR id IN string_split(video_ids, ',') IF list_contains(reported, id)]) AS answered
    FROM ({STATS_REQUEST_BATCHES_SQL})
    LEFT JOIN (SELECT run_date, list(DISTINCT video_id) AS reported FROM {STATS_ITEMS} GROUP BY ALL) USING (run_date)),
lost AS MATERIALIZED (
    SELECT run_date, endpoint, request_key, page_token, video_ids, coalesce(attempts, 0) AS attempts,
           last_attempt_at, last_status
    FROM batches LEFT JOIN (FROM requests WHERE page_token IS NULL) USING (run_date, endpoint, request_key)
    WHERE answered < id_count / 2 AND (answers < attempts OR coalesce(answers, 0) < batches))
SELECT * FROM lost
UNION ALL BY NAME
SELECT * EXCLUDE (answers) FROM requests ANTI JOIN lost USING (run_date, endpoint, request_key) WHERE answers = 0"""
