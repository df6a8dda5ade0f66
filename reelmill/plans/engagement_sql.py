"""DuckDB reference queries that the tests use to verify `engagement`."""

_AUTHORED_POSTS = """(
SELECT *, date_trunc('month', published_at) AS month
FROM posts_creator WHERE yt_user IS NOT NULL AND published_at IS NOT NULL)"""

_LATEST_PUBLISHED_AT = "(SELECT max(published_at) FROM posts_creator)"

_AUTHOR_MONTHS = f"""(
SELECT yt_user, began, month, count(published_at) AS posts, coalesce(sum(views), 0)::BIGINT AS views
FROM (
    SELECT yt_user, began, unnest(generate_series(began, {_LATEST_PUBLISHED_AT}, INTERVAL 1 MONTH)) AS month
    FROM (SELECT yt_user, min(month) AS began FROM {_AUTHORED_POSTS} GROUP BY yt_user))
LEFT JOIN {_AUTHORED_POSTS} USING (yt_user, month) GROUP BY ALL)"""

CREATOR_SCORECARD_SQL = """
SELECT *, rank() OVER (ORDER BY views DESC) AS views_rank
FROM (
    SELECT handle, count(video_id) AS posts, coalesce(sum(p.views), 0)::BIGINT AS views,
           coalesce(sum(p.likes), 0)::BIGINT AS likes,
           sum(p.likes) FILTER (p.views > 0)
               / sum(p.views) FILTER (p.views > 0 AND p.likes IS NOT NULL) AS like_rate,
           median(p.views) AS median_views, max(published_at) AS last_published_at
    FROM raw_creators c LEFT JOIN raw_posts p ON p.channel_id = c.channel_id AND published_at IS NOT NULL
    GROUP BY handle)"""

MONTHLY_ENGAGEMENT_TREND_SQL = f"""
SELECT yt_user, strftime(month, '%Y/%m') AS year_month, posts, views,
       views - lag(views) OVER author AS views_change, avg(views) OVER (author ROWS 2 PRECEDING) AS views_avg_3m,
       (sum(posts) OVER author)::BIGINT AS posts_to_date
FROM {_AUTHOR_MONTHS} WINDOW author AS (PARTITION BY yt_user ORDER BY month)"""

POSTING_STREAKS_SQL = f"""
WITH weeks AS (SELECT DISTINCT yt_user, date_trunc('week', published_at)::DATE AS week FROM {_AUTHORED_POSTS}),
streaks AS (
    SELECT yt_user, min(week) AS began, count(*) AS weeks
    FROM (SELECT *, week - 7 * (row_number() OVER (PARTITION BY yt_user ORDER BY week))::INTEGER AS run FROM weeks)
    GROUP BY yt_user, run),
gaps AS (
    SELECT yt_user, day - lag(day) OVER (PARTITION BY yt_user ORDER BY day) AS gap
    FROM (SELECT DISTINCT yt_user, published_at::DATE AS day FROM {_AUTHORED_POSTS}))
SELECT yt_user, sum(weeks)::BIGINT AS active_weeks, max(weeks) AS longest_streak,
       first(began ORDER BY weeks DESC, began) AS streak_start,
       (SELECT max(gap)::INTEGER FROM gaps WHERE gaps.yt_user = streaks.yt_user) AS longest_gap_days
FROM streaks GROUP BY yt_user"""

CREATOR_COHORT_RETENTION_SQL = f"""
SELECT strftime(began, '%Y/%m') AS cohort, date_diff('month', began, month)::INTEGER AS months_since,
       count(*) AS cohort_size, count(*) FILTER (posts > 0) AS active_authors,
       active_authors / cohort_size AS retention
FROM {_AUTHOR_MONTHS} GROUP BY began, month"""

ROLLING_TOP_POSTS_6M_SQL = f"""
SELECT yt_user, strftime(report, '%Y/%m') AS report_month, title, published_at, likes,
       rank() OVER (PARTITION BY yt_user, report ORDER BY likes DESC NULLS LAST)::INTEGER AS rank
FROM (SELECT *, month + to_months(unnest([0, 1, 2, 3, 4, 5])) AS report FROM {_AUTHORED_POSTS})
WHERE report <= {_LATEST_PUBLISHED_AT} QUALIFY rank <= 3"""

BREAKOUT_POSTS_SQL = """
SELECT yt_user, title, published_at, views, median(views) OVER author AS median_views,
       views / median_views AS ratio
FROM posts_creator WHERE yt_user IS NOT NULL AND views IS NOT NULL
WINDOW author AS (PARTITION BY yt_user)
QUALIFY count(*) OVER author >= 5 AND median_views > 0 AND views >= 10 * median_views"""
