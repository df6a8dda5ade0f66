"""DuckDB reference queries that the tests compare `pages` results against."""

from reelmill.plans.export_sql import USER_ID_IN_HTML
from reelmill.sources.sources_sql import PAGE_HTML

_LINKS = """regexp_extract_all(html, 'href="/wiki/([^"]*)"', 1)"""

RESOLVE_WIKI_REDIRECTS_SQL = f"""
WITH RECURSIVE articles AS MATERIALIZED (
    SELECT *, CASE WHEN starts_with(html, '<div class="redirect">') THEN {_LINKS}[1] END AS target
    FROM {PAGE_HTML}),
walks AS (
    SELECT wiki_page, wiki_page AS reached, []::VARCHAR[] AS passed FROM articles
    UNION ALL
    SELECT w.wiki_page, a.target, list_append(passed, reached)
    FROM walks w JOIN articles a ON a.wiki_page = reached
    WHERE a.target IS NOT NULL AND NOT list_contains(passed, reached)),
ends AS (
    SELECT w.wiki_page, reached AS final_page, len(passed)::INTEGER AS hops,
           if(a.html IS NULL, 'missing', 'ok') AS status
    FROM walks w LEFT JOIN articles a ON a.wiki_page = reached WHERE a.target IS NULL)
SELECT wiki_page, final_page, hops, coalesce(status, 'loop') AS status
FROM articles LEFT JOIN ends USING (wiki_page)"""

REDIRECTED_USER_IDS_SQL = f"""
SELECT {USER_ID_IN_HTML} AS user_id, moved.wiki_page, final_page
FROM ({RESOLVE_WIKI_REDIRECTS_SQL}) moved JOIN {PAGE_HTML} final ON final.wiki_page = final_page
WHERE hops > 0 AND user_id IS NOT NULL"""

CREATOR_PAGE_INFLUENCE_SQL = f"""
WITH RECURSIVE nodes AS MATERIALIZED (SELECT *, count(*) OVER () AS n FROM {PAGE_HTML} WHERE html IS NOT NULL),
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY wiki_page) AS degree
    FROM (SELECT DISTINCT wiki_page, unnest({_LINKS}) AS target FROM nodes)
    WHERE target <> wiki_page AND target IN (SELECT wiki_page FROM nodes)),
scores AS (
    SELECT wiki_page, n, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT wiki_page, n, step + 1,
           0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(if(linking, 0, score)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT DISTINCT wiki_page, true AS linking FROM edges) USING (wiki_page)
    LEFT JOIN (
        SELECT target, sum(score / degree) AS received FROM edges JOIN scores USING (wiki_page) GROUP BY target)
        ON target = wiki_page
    WHERE step < 20)
SELECT wiki_page, (SELECT count(*) FROM edges WHERE target = scores.wiki_page) AS in_links, score
FROM scores WHERE step = 20"""
