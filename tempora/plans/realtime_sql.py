"""SQL statements of the exact point-in-time jobs, straight from their definitions, for checking them in DuckDB."""

from __future__ import annotations

_CLEAN = "SELECT DISTINCT series_id, obs_date, vintage, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM releases"

REALTIME_PANEL_SQL = f"""
WITH r AS ({_CLEAN}),
months AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(vintage)), date_trunc('month', max(vintage)), INTERVAL 1 MONTH)) AS DATE)) AS as_of FROM r),
known AS (SELECT m.as_of, r.* FROM months m JOIN r ON r.vintage <= m.as_of
          QUALIFY row_number() OVER (PARTITION BY m.as_of, r.series_id, r.obs_date ORDER BY r.vintage DESC) = 1)
SELECT as_of, series_id, obs_date, vintage, value, CAST(as_of - obs_date AS INTEGER) AS age_days FROM known WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, series_id ORDER BY obs_date DESC) = 1
"""

REVISION_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({_CLEAN}) WHERE value IS NOT NULL),
o AS (SELECT series_id, obs_date, min(vintage) AS v0, max(vintage) AS v1, arg_min(value, vintage) AS x0, arg_max(value, vintage) AS x1 FROM r GROUP BY ALL)
SELECT series_id, count(*) AS n_obs, count(*) FILTER (WHERE v1 > v0) AS n_revised, avg(v0 - obs_date) AS delay_days,
       avg(v1 - v0) FILTER (WHERE v1 > v0) AS settle_days, avg(x1 - x0) FILTER (WHERE v1 > v0) AS bias, avg(abs(x1 - x0)) FILTER (WHERE v1 > v0) AS mean_abs,
       avg(abs(x1 - x0)) FILTER (WHERE v1 > v0) / nullif(stddev_samp(x1) FILTER (WHERE v1 > v0), 0) AS noise
FROM o GROUP BY series_id
"""
