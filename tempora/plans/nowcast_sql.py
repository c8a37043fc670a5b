"""SQL statements of the nowcast and level-change feature panels, for checking them in DuckDB."""

from __future__ import annotations

from tempora.plans.params import GROWTH_CODE_SQL, ranked_sql
from tempora.plans.series_sql import LATEST_RELEASE_SQL, MONTHLY_LAST_SQL, interpolate_sql
from tempora.plans.sql_common import ewm_sql

_XS = f"""
SELECT s.series_id FROM spans s, spans y
WHERE y.series_id = {GROWTH_CODE_SQL} AND s.series_id IN (SELECT series_id FROM ({ranked_sql("M", None)}))
  AND s.lo <= y.lo AND s.hi >= y.hi - INTERVAL 3 MONTH
"""

NOWCAST_FEATURES_SQL = f"""
WITH m AS ({MONTHLY_LAST_SQL}),
spans AS (SELECT series_id, date_trunc('month', min(obs_date)) AS lo, date_trunc('month', max(obs_date)) AS hi
          FROM ({LATEST_RELEASE_SQL}) WHERE value IS NOT NULL GROUP BY series_id),
xs AS ({_XS}),
yi AS ({interpolate_sql(f"SELECT series_id, ts, value FROM m WHERE series_id = {GROWTH_CODE_SQL}", "series_id", "ts")}),
xst AS (SELECT m.series_id, m.ts,
               CASE WHEN c.non_stationary THEN m.value - lag(m.value, 12) OVER (PARTITION BY m.series_id ORDER BY m.ts)
                    ELSE m.value END AS value
        FROM m JOIN (SELECT DISTINCT code, non_stationary FROM series_catalog) c ON c.code = m.series_id
        WHERE m.series_id IN (SELECT series_id FROM xs)),
months AS (SELECT ts FROM yi UNION SELECT ts FROM xst),
g AS (SELECT mo.ts, x.series_id, xst.value FROM months mo CROSS JOIN xs x
      LEFT JOIN xst ON xst.series_id = x.series_id AND xst.ts = mo.ts),
f AS (SELECT ts, series_id, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM g),
ind AS (SELECT ts, map_from_entries(list((series_id, value) ORDER BY series_id)) AS indicator_values,
               count(value) AS nx FROM f GROUP BY ts),
y0 AS (SELECT mo.ts, yi.value AS target, 1 AS p FROM months mo LEFT JOIN yi ON yi.ts = mo.ts),
y1 AS (SELECT *, lag(target, 1) OVER w AS y_lag1, lag(target, 2) OVER w AS y_lag2, lag(target, 3) OVER w AS y_lag3
       FROM y0 WINDOW w AS (PARTITION BY p ORDER BY ts)),
y2 AS (SELECT *,
  CASE WHEN count(y_lag1) OVER w3 = 3 THEN avg(y_lag1) OVER w3 END AS y_mean3,
  CASE WHEN count(y_lag1) OVER w6 = 6 THEN avg(y_lag1) OVER w6 END AS y_mean6,
  CASE WHEN count(y_lag1) OVER w12 = 12 THEN avg(y_lag1) OVER w12 END AS y_mean12,
  {ewm_sql('y_lag1', 0.25, 'p', 'ts')} AS y_ewm3, {ewm_sql('y_lag1', 1.0 / 7.0, 'p', 'ts')} AS y_ewm6,
  y_lag1 - lag(y_lag1, 2) OVER w AS y_diff2, y_lag1 - lag(y_lag1, 3) OVER w AS y_diff3,
  y_lag1 - lag(y_lag1, 6) OVER w AS y_diff6, y_lag1 - lag(y_lag1, 9) OVER w AS y_diff9,
  y_lag1 - lag(y_lag1, 12) OVER w AS y_diff12
  FROM y1 WINDOW w AS (PARTITION BY p ORDER BY ts),
    w3 AS (PARTITION BY p ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
    w6 AS (PARTITION BY p ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
    w12 AS (PARTITION BY p ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT y2.ts, target, target IS NULL AS scoring, coalesce(indicator_values, MAP {{}}) AS indicator_values, y_lag1, y_lag2, y_lag3, y_mean3, y_mean6, y_mean12,
       y_ewm3, y_ewm6, y_diff2, y_diff3, y_diff6, y_diff9, y_diff12
FROM y2 LEFT JOIN ind USING (ts)
WHERE coalesce(nx, 0) = (SELECT count(*) FROM xs) AND y_lag1 IS NOT NULL AND y_lag2 IS NOT NULL AND y_lag3 IS NOT NULL
  AND y_mean3 IS NOT NULL AND y_mean6 IS NOT NULL AND y_mean12 IS NOT NULL AND y_ewm3 IS NOT NULL
  AND y_ewm6 IS NOT NULL AND y_diff2 IS NOT NULL AND y_diff3 IS NOT NULL AND y_diff6 IS NOT NULL
  AND y_diff9 IS NOT NULL AND y_diff12 IS NOT NULL
"""

_LEVEL_CODES = f"""
SELECT series_id, 'v' AS role FROM ({ranked_sql('M', 1)})
UNION ALL SELECT series_id, 'm' FROM ({ranked_sql('M', 3)}) WHERE series_id NOT IN ({ranked_sql('M', 1)})
UNION ALL SELECT series_id, 'q' FROM ({ranked_sql('Q', 1)})
"""

LEVEL_CHANGE_FEATURES_SQL = f"""
WITH lr AS ({LATEST_RELEASE_SQL}),
codes AS ({_LEVEL_CODES}),
mb AS (SELECT lr.series_id, CAST(date_trunc('month', obs_date) AS DATE) AS ts, avg(value) AS value
       FROM lr JOIN codes c ON c.series_id = lr.series_id AND c.role IN ('v', 'm') GROUP BY ALL),
mbo AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM mb GROUP BY series_id),
mm AS (SELECT s.series_id, s.ts, mb.value FROM
       (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ts FROM mbo) s
       LEFT JOIN mb USING (series_id, ts)),
qb AS (SELECT lr.series_id, CAST(date_trunc('quarter', obs_date) AS DATE) AS ts, avg(value) AS value
       FROM lr JOIN codes c ON c.series_id = lr.series_id AND c.role = 'q' GROUP BY ALL),
qbo AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM qb GROUP BY series_id),
qm0 AS (SELECT s.series_id, s.ts, qb.value FROM
        (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ts FROM qbo) s
        LEFT JOIN qb USING (series_id, ts)),
qm AS ({interpolate_sql("SELECT series_id, ts, value FROM qm0", "series_id", "ts")}),
v0 AS (SELECT ts, value - lag(value, 12) OVER (ORDER BY ts) AS d12 FROM mm
       WHERE series_id IN (SELECT series_id FROM codes WHERE role = 'v')),
v AS (SELECT ts, lead(d12, 1) OVER (ORDER BY ts) AS target FROM v0),
ind AS (SELECT * FROM mm WHERE series_id IN (SELECT series_id FROM codes WHERE role = 'm')
        UNION ALL SELECT series_id, ts, value FROM qm),
c AS (SELECT series_id, ts, value - lag(value, 12) OVER (PARTITION BY series_id ORDER BY ts) AS c FROM ind),
fe AS (SELECT series_id, ts, c,
         CASE WHEN count(c) OVER w3 = 3 THEN avg(c) OVER w3 END AS m3,
         CASE WHEN count(c) OVER w6 = 6 THEN avg(c) OVER w6 END AS m6
       FROM c WINDOW w3 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
                     w6 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
long AS (SELECT series_id || '_c' AS name, ts, c AS value FROM fe
         UNION ALL SELECT series_id || '_mean3', ts, m3 FROM fe UNION ALL SELECT series_id || '_mean6', ts, m6 FROM fe),
names AS (SELECT DISTINCT series_id || s AS name FROM codes, (VALUES ('_c'), ('_mean3'), ('_mean6')) t(s)
          WHERE role IN ('m', 'q')),
months AS (SELECT ts FROM mm UNION SELECT ts FROM qm),
g AS (SELECT mo.ts, n.name, long.value FROM months mo CROSS JOIN names n
      LEFT JOIN long ON long.name = n.name AND long.ts = mo.ts),
f AS (SELECT ts, name, last_value(value IGNORE NULLS) OVER (PARTITION BY name ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM g),
p AS (SELECT ts, map_from_entries(list((name, value) ORDER BY name)) AS features, count(value) AS nv FROM f GROUP BY ts)
SELECT ts, target, features FROM p JOIN v USING (ts)
WHERE target IS NOT NULL AND nv = (SELECT count(*) FROM names)
"""
