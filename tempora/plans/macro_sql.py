"""SQL statement of the leading-indicator job, straight from its definition, for checking it in DuckDB."""

from __future__ import annotations

from tempora.plans.series_sql import LATEST_RELEASE_SQL, MONTHLY_LAST_SQL, interpolate_sql

LEADING_INDICATORS_SQL = f"""
WITH c AS (SELECT code AS series_id, bool_or(non_stationary) AS flag, bool_or(upper(trim(frequency)) = 'Q') AS quarterly FROM series_catalog GROUP BY code),
y AS (SELECT series_id FROM ({LATEST_RELEASE_SQL}) JOIN c USING (series_id) WHERE quarterly AND value IS NOT NULL
      GROUP BY series_id ORDER BY count(*) DESC, series_id LIMIT 1),
f AS ({interpolate_sql(f"SELECT series_id, ts, value FROM ({MONTHLY_LAST_SQL})", "series_id", "ts")}),
s AS (SELECT series_id, ts, CASE WHEN flag THEN value - lag(value, 12) OVER (PARTITION BY series_id ORDER BY ts) ELSE value END AS v FROM f JOIN c USING (series_id)),
p AS (SELECT x.series_id, l.lead, CASE WHEN t.v IS NOT NULL THEN x.v END AS x, CASE WHEN x.v IS NOT NULL THEN t.v END AS y
      FROM s x CROSS JOIN (SELECT CAST(unnest(range(13)) AS INTEGER) AS lead) l
      LEFT JOIN (SELECT * FROM s WHERE series_id IN (SELECT * FROM y)) t ON t.ts = last_day(x.ts + to_months(l.lead))
      WHERE x.series_id NOT IN (SELECT * FROM y)),
r AS (SELECT series_id, lead, count(x) AS n, CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr FROM p GROUP BY ALL)
SELECT *, corr IS NOT NULL AND row_number() OVER (PARTITION BY series_id ORDER BY round(abs(corr), 9) DESC NULLS LAST, lead) = 1 AS best FROM r
"""
