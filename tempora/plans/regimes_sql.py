"""SQL statements of what the regime jobs compute, for checking them in DuckDB."""

from __future__ import annotations

from tempora.plans.market_sql import CLOSES_SQL, DAILY_RETURNS_SQL, PERIOD_RETURNS_SQL, density_sql
from tempora.plans.params import GROWTH_CODE_SQL, INFLATION_CODE_SQL
from tempora.plans.sql_common import ewm_sql
from tempora.plans.series_sql import QUARTERLY_MEAN_SQL


def _direction(src: str) -> str:
    return f"""
SELECT series_id, ts, CAST(coalesce(last_value(nullif(raw, 0) IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS dir
FROM (SELECT *, CASE WHEN x IS NULL OR p IS NULL THEN 0 WHEN p < 0 THEN -sign(x - p) ELSE sign(x - p) END AS raw
      FROM (SELECT *, lag(x) OVER (PARTITION BY series_id ORDER BY ts) AS p
            FROM (SELECT series_id, ts, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x FROM ({src}))))
"""


DIRECTION_SQL = _direction(QUARTERLY_MEAN_SQL)

REGIME_SQL = f"""
WITH qm AS ({QUARTERLY_MEAN_SQL}),
q AS (SELECT * FROM qm WHERE value IS NOT NULL AND (series_id = {GROWTH_CODE_SQL} OR series_id = {INFLATION_CODE_SQL})),
both_q AS (SELECT ts FROM q GROUP BY ts HAVING count(*) = 2),
d AS ({_direction("SELECT q.* FROM q JOIN both_q USING (ts)")}),
w AS (SELECT ts, max(dir) FILTER (WHERE series_id = {GROWTH_CODE_SQL}) AS growth_dir,
             max(dir) FILTER (WHERE series_id = {INFLATION_CODE_SQL}) AS inflation_dir FROM d GROUP BY ts),
r AS (SELECT *, CASE WHEN growth_dir = 1 AND inflation_dir = -1 THEN 1 WHEN growth_dir = 1 AND inflation_dir = 1 THEN 2
                     WHEN growth_dir = -1 AND inflation_dir = 1 THEN 3 ELSE 4 END AS regime FROM w)
SELECT ts, growth_dir, inflation_dir, regime,
  CASE regime WHEN 1 THEN 2 WHEN 2 THEN 1 ELSE regime END AS regime_v1,
  CASE regime WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN -1 ELSE -2 END AS score
FROM r
"""

CLASSIFY_REGIME_SQL = REGIME_SQL

SIGNED_STREAK_SQL = f"""
WITH r AS ({REGIME_SQL}),
c AS (SELECT ts, growth_dir, growth_dir IS DISTINCT FROM lag(growth_dir) OVER (ORDER BY ts) AS changed FROM r),
g AS (SELECT *, sum(CAST(changed AS INTEGER)) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c)
SELECT ts, growth_dir, CAST(growth_dir * row_number() OVER (PARTITION BY run ORDER BY ts) AS INTEGER) AS streak, changed
FROM g
"""

REVERSAL_ALERT_SQL = f"""
WITH s AS ({SIGNED_STREAK_SQL}),
v AS (SELECT *, CASE WHEN lag(streak) OVER (ORDER BY ts) > 2 THEN 1 ELSE 0 END AS vol_watch FROM s)
SELECT ts, streak, vol_watch, CASE WHEN vol_watch = 1 AND changed THEN 1 ELSE 0 END AS danger FROM v
"""

REGIME_RETURNS_SQL = f"""
WITH r AS ({REGIME_SQL}), p AS ({PERIOD_RETURNS_SQL})
SELECT p.ticker, CAST(r.regime AS INTEGER) AS regime, count(*) AS n, avg(p.ret) AS mean_return,
       stddev_samp(p.ret) AS std_return
FROM p JOIN r USING (ts) GROUP BY p.ticker, r.regime
"""

CONDITIONAL_STATS_SQL = REGIME_RETURNS_SQL

ASOF_JOIN_SQL = f"""
WITH r AS ({REGIME_SQL}), c AS ({CLOSES_SQL})
SELECT c.ticker, c.ts, c.value, r.regime, r.ts AS regime_ts FROM c ASOF LEFT JOIN r ON c.ts >= r.ts
"""

REGIME_DAILY_DISTRIBUTION_SQL = f"""
WITH r AS ({REGIME_SQL}), d AS ({DAILY_RETURNS_SQL}),
j AS (SELECT d.ticker, d.ts, d.r, rr.regime FROM d ASOF LEFT JOIN (SELECT ts + INTERVAL 1 DAY AS f, regime FROM r) rr
      ON d.ts >= rr.f WHERE d.r IS NOT NULL)
SELECT ticker, CAST(regime AS INTEGER) AS regime, bin, bin_lo, bin_hi, density, n, mean_return, std_return
FROM ({density_sql('ticker, regime', 'SELECT * FROM j WHERE regime IS NOT NULL', 50, True)})
"""

SMOOTHED_LEVELS_SQL = f"""
WITH d AS ({DIRECTION_SQL}), q AS ({QUARTERLY_MEAN_SQL}),
n AS (SELECT q.series_id, q.ts, q.value, d.dir FROM q JOIN d USING (series_id, ts) WHERE q.value IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY q.series_id ORDER BY q.ts DESC) <= 80)
SELECT series_id, ts, value, dir, (value + lag(value) OVER (PARTITION BY series_id ORDER BY ts)) / 2 AS mean_2,
       {ewm_sql("value", 1 / 4, "series_id", "ts")} AS ewm_3
FROM n
"""
