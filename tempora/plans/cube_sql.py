"""SQL statements of what the cube and indicator jobs compute, for checking them in DuckDB."""

from __future__ import annotations

_PARSED = """
SELECT *, CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}$') AND CAST(substr(period, 6, 2) AS INTEGER) BETWEEN 1 AND 12
               THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER), 1)
               WHEN regexp_matches(period, '^[0-9]{4}M[0-9]{2}$') AND CAST(substr(period, 6, 2) AS INTEGER) BETWEEN 1 AND 12
               THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER), 1) END AS month,
       regexp_matches(period, '^[0-9]{4}-[0-9]{2}$') AS dash,
       CASE WHEN isnan(value) OR CAST(value AS VARCHAR) = 'nan' THEN NULL ELSE value END AS v
FROM stat_cube
"""


def _extract(where: str) -> str:
    return f"""
SELECT unit, age, sex, geo, month, v AS value, obs_flag FROM ({_PARSED})
WHERE month IS NOT NULL {where}
QUALIFY row_number() OVER (PARTITION BY unit, age, sex, geo, month ORDER BY dash DESC) = 1
"""


CUBE_EXTRACT_SQL = _extract("AND unit = 'pct_active' AND sex IN ('f', 'm') AND month >= DATE '2024-01-01'")

CUBE_ZSCORE_SQL = f"""
WITH e AS ({_extract('')})
SELECT unit, age, sex, geo, month, value,
  CASE WHEN count(value) OVER s >= 2 AND stddev_samp(value) OVER s <> 0
       THEN (value - avg(value) OVER s) / stddev_samp(value) OVER s END AS z
FROM e WINDOW s AS (PARTITION BY unit, age, sex, geo)
"""

DIMENSION_CODES_SQL = """
SELECT 'unit' AS dimension, unit AS code, count(*) AS n_rows FROM stat_cube GROUP BY unit
UNION ALL SELECT 'age', age, count(*) FROM stat_cube GROUP BY age
UNION ALL SELECT 'sex', sex, count(*) FROM stat_cube GROUP BY sex
UNION ALL SELECT 'geo', geo, count(*) FROM stat_cube GROUP BY geo
"""

INDICATOR_FLATTEN_SQL = """
WITH d AS (SELECT doc_id, fetched_at,
             from_json(json_extract(body, '$[1]'),
               '[{"indicator": {"id": "VARCHAR"}, "country": {"id": "VARCHAR", "value": "VARCHAR"}, "date": "VARCHAR", "value": "DOUBLE"}]') AS obs
           FROM indicator_docs),
o AS (SELECT doc_id, fetched_at, unnest(obs) AS o FROM d WHERE obs IS NOT NULL)
SELECT o.indicator.id AS indicator, o.country.id AS country_id, o.country.value AS country_name,
       CAST(o.date AS INTEGER) AS year, make_date(CAST(o.date AS INTEGER), 1, 1) AS ts, o.value AS value, doc_id
FROM o
QUALIFY row_number() OVER (PARTITION BY o.indicator.id, o.country.id, CAST(o.date AS INTEGER)
                           ORDER BY fetched_at DESC, doc_id DESC) = 1
"""

DEMEAN_SQL = f"""
WITH f AS ({INDICATOR_FLATTEN_SQL}),
i AS (SELECT min(indicator) AS code FROM f WHERE suffix(indicator, 'lcu')),
g AS (SELECT country_id, year, CASE WHEN value > 0 AND p > 0 THEN ln(value) - ln(p) END AS g
      FROM (SELECT *, lag(value) OVER (PARTITION BY country_id ORDER BY year) AS p FROM f
            WHERE indicator = (SELECT code FROM i)))
SELECT country_id, year, g, g - avg(g) OVER (PARTITION BY country_id) AS dm FROM g
"""

ROLLING_BACKTEST_SQL = f"""
WITH d AS (SELECT * FROM ({DEMEAN_SQL}) WHERE dm IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY country_id ORDER BY year) AS rn, count(*) OVER (PARTITION BY country_id) AS n,
             lead(dm) OVER (PARTITION BY country_id ORDER BY year) AS actual,
             lead(year) OVER (PARTITION BY country_id ORDER BY year) AS next_year FROM d)
SELECT country_id, CAST(next_year AS INTEGER) AS year, CAST(year AS INTEGER) AS origin_year, actual, dm AS predicted
FROM r WHERE rn >= n - 10 AND rn <= n - 1 AND rn >= n - 10
"""
