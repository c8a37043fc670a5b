"""SQL statement of the recession feature table, for checking it in DuckDB."""

from __future__ import annotations

from tempora.plans.recession import FEATURE_SERIES, LAGS
from tempora.plans.series_sql import LATEST_RELEASE_SQL

_DIFFS = ", ".join(f"v - lag(v, {k}) OVER w AS d{k}" for k in LAGS)
_WIDE = ", ".join(f"max(d{k}) FILTER (WHERE name = '{s}') AS {s}_d{k}" for s in FEATURE_SERIES for k in LAGS)
_COMPLETE = " AND ".join(f"{s}_d{k} IS NOT NULL" for s in FEATURE_SERIES for k in LAGS)
_COLS = ", ".join(f"{s}_d{k}" for s in FEATURE_SERIES for k in LAGS)

RECESSION_FEATURES_SQL = f"""
WITH lr AS ({LATEST_RELEASE_SQL}),
codes AS (SELECT series_id, 'rate_' || CAST(row_number() OVER (ORDER BY n DESC, series_id) AS VARCHAR) AS name
          FROM (SELECT c.code AS series_id, r.n FROM (SELECT DISTINCT code FROM series_catalog) c
                JOIN (SELECT series_id, count(DISTINCT obs_date) AS n FROM releases GROUP BY series_id) r
                ON r.series_id = c.code ORDER BY r.n DESC, c.code LIMIT 3)),
obs AS (SELECT lr.obs_date, lr.value, c.name FROM lr JOIN codes c USING (series_id)),
cal AS (SELECT name, obs_date AS ts, value FROM obs),
grid AS (SELECT d.ts, n.name FROM (SELECT DISTINCT ts FROM cal) d, (SELECT name FROM codes) n),
f AS (SELECT g.name, g.ts, last_value(c.value IGNORE NULLS) OVER (PARTITION BY g.name ORDER BY g.ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0 AS v
      FROM grid g LEFT JOIN cal c USING (ts, name)),
sp AS (SELECT ts, max(v) FILTER (WHERE name = 'rate_3') - max(v) FILTER (WHERE name = 'rate_2') AS v FROM f GROUP BY ts),
allv AS (SELECT name, ts, v FROM f UNION ALL SELECT 'spread', ts, v FROM sp),
d AS (SELECT name, ts, {_DIFFS} FROM allv WINDOW w AS (PARTITION BY name ORDER BY ts)),
wide AS (SELECT ts, {_WIDE} FROM d GROUP BY ts),
lab AS (SELECT ts, CASE WHEN EXISTS (SELECT 1 FROM recession_intervals i WHERE i.start_date <= wide.ts
                                     AND (i.end_date IS NULL OR wide.ts <= i.end_date)) THEN 1 ELSE 0 END AS recession
        FROM wide)
SELECT ts, CAST(recession AS INTEGER) AS recession, {_COLS} FROM wide JOIN lab USING (ts) WHERE {_COMPLETE}
"""
