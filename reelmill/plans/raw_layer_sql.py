"""DuckDB reference query that the tests compare the `raw_layer` result against."""

from reelmill.sources.sources_sql import PROPOSALS

INIT_RAW_LAYER_SQL = f"""
SELECT * FROM watchlist
UNION ALL
SELECT handle, name, true, TIMESTAMP '2026-09-04 00:00:00'
FROM {PROPOSALS}
WHERE length(handle) <= 100 AND (name IS NULL OR length(name) <= 255)
  AND handle NOT IN (SELECT handle FROM watchlist)
QUALIFY line_id = min(line_id) OVER (PARTITION BY handle)"""
