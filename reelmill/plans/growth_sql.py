"""DuckDB reference queries that the tests compare `growth` results against."""

from reelmill.sources.sources_sql import READINGS

_CLOSING_READINGS, _CLOSING_COUNTS = (
    f"""(
SELECT *, read_at::DATE AS read_day FROM {READINGS} WHERE {predicate}
QUALIFY nth = max(nth) OVER (PARTITION BY video_id, read_day))"""
    for predicate in ("views IS NOT NULL", "views > 0")
)

POST_EDIT_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, nth = 1 OR title IS DISTINCT FROM lag(title) OVER video
                      OR tags IS DISTINCT FROM lag(tags) OVER video AS edited
    FROM {READINGS} WINDOW video AS (PARTITION BY video_id ORDER BY nth)),
numbered AS (
    SELECT *, sum(edited::INTEGER) OVER (PARTITION BY video_id ORDER BY nth)::INTEGER AS version FROM marked)
SELECT video_id, version, title, tags, count(*) AS readings, min(read_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY video_id ORDER BY version) AS valid_to
FROM numbered GROUP BY video_id, version, title, tags"""

VIDEO_DAILY_GROWTH_SQL = f"""
SELECT video_id, read_day, views, likes, (read_day - lag(read_day) OVER video)::INTEGER AS days_since,
       views - lag(views) OVER video AS views_gained, likes - lag(likes) OVER video AS likes_gained
FROM {_CLOSING_READINGS} WINDOW video AS (PARTITION BY video_id ORDER BY read_day)"""

FIRST_WEEK_VIEWS_SQL = f"""
WITH readings AS MATERIALIZED {READINGS},
marks AS (SELECT *, published_at + INTERVAL 168 HOUR AS mark FROM readings WHERE nth = 1),
known AS (
    SELECT video_id, m.channel_id, m.published_at, r.read_at, r.views
    FROM marks m JOIN readings r USING (video_id)
    WHERE r.views IS NOT NULL AND r.read_at <= mark
      AND EXISTS (FROM readings later WHERE later.video_id = m.video_id AND later.read_at > mark)
    QUALIFY r.nth = max(r.nth) OVER (PARTITION BY video_id))
SELECT *, rank() OVER (PARTITION BY channel_id ORDER BY views DESC)::INTEGER AS rank FROM known"""

VIEW_COUNTER_DROPS_SQL = f"""
SELECT video_id, read_day, views, lag(views) OVER video AS views_before,
       lead(CASE WHEN views > 0 THEN views END IGNORE NULLS) OVER video AS views_after,
       CASE WHEN views_after >= views_before THEN 'glitch' WHEN views_after < views_before THEN 'correction'
            ELSE 'open' END AS verdict
FROM {_CLOSING_READINGS} WINDOW video AS (PARTITION BY video_id ORDER BY read_day) QUALIFY views < views_before"""

CHANNEL_DAILY_VIEWS_SQL = f"""
WITH best AS (
    SELECT video_id, read_day, first(channel_id) OVER video AS channel_id, max(views) OVER video AS views
    FROM {_CLOSING_COUNTS} WINDOW video AS (PARTITION BY video_id ORDER BY read_day)),
steps AS (
    SELECT channel_id, lag(read_day) OVER video AS since, read_day - since AS days,
           views - lag(views) OVER video AS gain
    FROM best WINDOW video AS (PARTITION BY video_id ORDER BY read_day))
SELECT channel_id, since + 1 + nth::INTEGER AS day, count(*) AS videos,
       sum((gain + nth) // days)::BIGINT AS views_gained
FROM (SELECT *, unnest(range(days)) AS nth FROM steps) GROUP BY ALL"""
