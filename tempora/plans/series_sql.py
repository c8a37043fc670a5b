"""SQL statements of what the release-series jobs compute, for checking them in DuckDB.

Each constant states one job's result over the landed tables registered as
views under their own names. They are written independently of the Spark code.
NaN is also recognised by its text form: DuckDB's ``isnan`` can miss Parquet
NaNs once a filter is pushed into the scan.
"""

from tempora.plans.sql_common import ewm_sql

LATEST_RELEASE_SQL = """
SELECT series_id, obs_date, vintage, CASE WHEN (isnan(value) OR CAST(value AS VARCHAR) = 'nan') THEN NULL ELSE value END AS value
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY vintage DESC) AS rn
      FROM releases) WHERE rn = 1
"""


def _resample(label: str, agg: str, spine: str, fill_zero: bool = False) -> str:
    val = "coalesce(b.value, 0.0)" if fill_zero else "b.value"
    return f"""
WITH lr AS ({LATEST_RELEASE_SQL}),
b AS (SELECT series_id, {label} AS ts, {agg} AS value FROM lr GROUP BY series_id, {label}),
bounds AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM b GROUP BY series_id),
spine AS (SELECT series_id, CAST(d AS DATE) AS d FROM (SELECT series_id, unnest({spine}) AS d FROM bounds))
SELECT s.series_id, {{out}} AS ts, {val} AS value
FROM spine s LEFT JOIN b ON b.series_id = s.series_id AND b.ts = {{out}}
"""


def _spine_sql(step: str, last_day: bool) -> tuple[str, str]:
    if last_day:
        return (f"generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE), {step})",
                "last_day(s.d)")
    return f"generate_series(lo, hi, {step})", "s.d"


def _bucketed(label, agg, step, last_day, fill_zero=False):
    spine, out = _spine_sql(step, last_day)
    return _resample(label, agg, spine, fill_zero).replace("{out}", out)


LAST_NONNULL = "arg_max(value, obs_date) FILTER (WHERE value IS NOT NULL)"
QUARTER_END = "last_day(CAST(date_trunc('quarter', obs_date) AS DATE) + INTERVAL 2 MONTH)"

MONTHLY_LAST_SQL = _bucketed("last_day(obs_date)", LAST_NONNULL, "INTERVAL 1 MONTH", True)
MONTHLY_MEAN_SQL = _bucketed("CAST(date_trunc('month', obs_date) AS DATE)", "avg(value)", "INTERVAL 1 MONTH", False)
QUARTERLY_MEAN_SQL = _bucketed(QUARTER_END, "avg(value)", "INTERVAL 3 MONTH", True)
QUARTERLY_SUM_SQL = _bucketed(QUARTER_END, "sum(value)", "INTERVAL 3 MONTH", True, fill_zero=True)
BUSINESS_DAY_LAST_SQL = """
WITH lr AS ({lr}),
b AS (SELECT series_id, CAST(obs_date - (CASE WHEN isodow(obs_date) > 5 THEN isodow(obs_date) - 5 ELSE 0 END) * INTERVAL 1 DAY AS DATE) AS ts,
             {agg} AS value FROM lr GROUP BY ALL),
bounds AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM b GROUP BY series_id),
spine AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ts FROM bounds)
SELECT s.series_id, s.ts, b.value FROM spine s LEFT JOIN b USING (series_id, ts) WHERE isodow(s.ts) <= 5
""".format(lr=LATEST_RELEASE_SQL, agg=LAST_NONNULL)


def on_monthly_last(body: str) -> str:
    """Prefix a query body with the monthly_last result as view ``m``.

    A body that starts with a comma continues the WITH list with its own views.
    """
    return f"WITH m AS ({MONTHLY_LAST_SQL}){body}"


FORWARD_FILL_SQL = f"""
WITH lr AS ({LATEST_RELEASE_SQL})
SELECT series_id, obs_date, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM lr
"""

BACKWARD_FILL_SQL = f"""
WITH lr AS ({LATEST_RELEASE_SQL})
SELECT series_id, obs_date, first_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_date
       ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS value FROM lr
"""


def interpolate_sql(src: str, key: str, ts: str) -> str:
    return f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {ts}) AS p FROM ({src})),
n AS (SELECT *,
  max(CASE WHEN value IS NOT NULL THEN p END) OVER (PARTITION BY {key} ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa,
  min(CASE WHEN value IS NOT NULL THEN p END) OVER (PARTITION BY {key} ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pb
  FROM s),
v AS (SELECT n.*, a.value AS va, b.value AS vb FROM n
      LEFT JOIN s a ON a.{key} = n.{key} AND a.p = n.pa LEFT JOIN s b ON b.{key} = n.{key} AND b.p = n.pb)
SELECT {key}, {ts}, CASE WHEN value IS NOT NULL THEN value WHEN pa IS NULL THEN NULL WHEN pb IS NULL THEN va
       ELSE va + (vb - va) * ((p - pa) / (pb - pa)) END AS value FROM v
"""


INTERPOLATE_LINEAR_SQL = interpolate_sql(f"SELECT series_id, obs_date, value FROM ({LATEST_RELEASE_SQL})",
                                          "series_id", "obs_date")

UPSAMPLE_MONTHLY_SQL = interpolate_sql(f"""
WITH lr AS ({LATEST_RELEASE_SQL}),
q AS (SELECT lr.* FROM lr JOIN (SELECT DISTINCT code FROM series_catalog WHERE upper(trim(frequency)) = 'Q') c
      ON c.code = lr.series_id),
b AS (SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS ts, avg(value) AS value FROM q GROUP BY ALL),
bounds AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM b GROUP BY series_id),
spine AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ts FROM bounds)
SELECT s.series_id, s.ts, b.value FROM spine s LEFT JOIN b USING (series_id, ts)
""", "series_id", "ts")

SHIFT_MONTH_START_SQL = f"""
SELECT series_id, obs_date, CAST(date_trunc('month', obs_date - INTERVAL 1 DAY) AS DATE) AS shifted, value
FROM ({LATEST_RELEASE_SQL})
"""

LAG_FEATURES_SQL = on_monthly_last("""
SELECT series_id, ts, value,
  lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY ts)
""")

LEAD_TARGETS_SQL = on_monthly_last("""
SELECT series_id, ts, value,
  lead(value, 1) OVER w AS lead_1, lead(value, 2) OVER w AS lead_2, lead(value, 3) OVER w AS lead_3,
  lead(value, 4) OVER w AS lead_4, lead(value, 5) OVER w AS lead_5, lead(value, 6) OVER w AS lead_6
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY ts)
""")

DIFFERENCE_SQL = on_monthly_last("""
SELECT series_id, ts, value, value - lag(value, 12) OVER (PARTITION BY series_id ORDER BY ts) AS diff FROM m
""")

PCT_CHANGE_SQL = on_monthly_last("""
, f AS (SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x FROM m),
g AS (SELECT *, lag(x, 12) OVER (PARTITION BY series_id ORDER BY ts) AS x0 FROM f)
SELECT series_id, ts, value, CASE WHEN x0 IS NULL OR x0 = 0 THEN NULL ELSE 100.0 * (x / x0 - 1) END AS change FROM g
""")

LOG_DIFFERENCE_SQL = on_monthly_last("""
SELECT series_id, ts, value, CASE WHEN value > 0 AND p > 0 THEN ln(value) - ln(p) END AS dlog
FROM (SELECT *, lag(value) OVER (PARTITION BY series_id ORDER BY ts) AS p FROM m)
""")

ROLLING_MEAN_SQL = on_monthly_last("""
SELECT series_id, ts, value, CASE WHEN count(value) OVER w = 3 THEN avg(value) OVER w END AS mean_n
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
""")

ROLLING_STD_SQL = on_monthly_last("""
SELECT series_id, ts, value, CASE WHEN count(value) OVER w = 12 THEN stddev_samp(value) OVER w END AS std_n
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
""")

WINDOW_VECTORS_SQL = on_monthly_last("""
SELECT series_id, ts, [lag(value, 4) OVER w, lag(value, 3) OVER w, lag(value, 2) OVER w, lag(value, 1) OVER w, value] AS vec
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY ts)
QUALIFY row_number() OVER w >= 5
""")

FILL_MEAN_SQL = on_monthly_last("""
SELECT series_id, ts, coalesce(value, avg(value) OVER (PARTITION BY series_id)) AS value FROM m
""")

MAKE_STATIONARY_SQL = on_monthly_last("""
SELECT m.series_id, m.ts,
  CASE WHEN c.non_stationary THEN m.value - lag(m.value, 12) OVER (PARTITION BY m.series_id ORDER BY m.ts)
       ELSE m.value END AS out
FROM m JOIN (SELECT DISTINCT code, non_stationary FROM series_catalog) c ON c.code = m.series_id
""")

EXTEND_FUTURE_SQL = on_monthly_last("""
SELECT series_id, ts, value, false AS future FROM m
UNION ALL
SELECT series_id, last_day(CAST(date_trunc('month', mx) AS DATE) + k * INTERVAL 1 MONTH) AS ts, NULL AS value, true AS future
FROM (SELECT series_id, max(ts) AS mx FROM m GROUP BY series_id), range(1, 4) t(k)
""")

NAIVE_FORECAST_SQL = on_monthly_last("""
SELECT series_id, ts, value AS actual, lag(value) OVER w AS predicted FROM m
WINDOW w AS (PARTITION BY series_id ORDER BY ts) QUALIFY row_number() OVER w > 1
""")

TIME_SPLIT_SQL = on_monthly_last("""
SELECT series_id, ts, rn AS row_num, CASE WHEN rn <= floor(n * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS split
FROM (SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS rn,
             count(*) OVER (PARTITION BY series_id) AS n FROM m)
""")

EXPANDING_FOLDS_SQL = on_monthly_last("""
, r AS (SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS rn,
              count(*) OVER (PARTITION BY series_id) AS n FROM m),
b AS (SELECT *, n // 11 AS b FROM r WHERE n // 11 > 0),
f AS (SELECT b.*, j FROM b, range(1, 11) t(j))
SELECT series_id, CAST(j AS INTEGER) AS fold, ts, CASE WHEN rn <= n - (10 - j + 1) * b THEN 'train' ELSE 'test' END AS role
FROM f WHERE rn <= n - (10 - j) * b
""")

ERROR_METRICS_SQL = on_monthly_last("""
, nf AS (SELECT series_id, ts, value AS actual, lag(value) OVER w AS predicted,
                row_number() OVER w AS rn, count(*) OVER (PARTITION BY series_id) AS n
         FROM m WINDOW w AS (PARTITION BY series_id ORDER BY ts)),
lab AS (SELECT series_id, actual, predicted, CASE WHEN rn <= floor(n * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS split
        FROM nf WHERE rn > 1 AND actual IS NOT NULL AND predicted IS NOT NULL),
both_ AS (SELECT * FROM lab UNION ALL SELECT series_id, actual, predicted, 'full' FROM lab),
mu AS (SELECT *, avg(actual) OVER (PARTITION BY series_id, split) AS ma FROM both_)
SELECT series_id, split, count(*) AS n, avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  avg(abs(actual - predicted)) AS mae,
  CASE WHEN sum((actual - ma) ^ 2) = 0 THEN NULL ELSE 1 - sum((actual - predicted) ^ 2) / sum((actual - ma) ^ 2) END AS r2
FROM mu GROUP BY series_id, split
""")

MAPE_SQL = on_monthly_last("""
, nf AS (SELECT series_id, value AS actual, lag(value) OVER w AS predicted FROM m
         WINDOW w AS (PARTITION BY series_id ORDER BY ts) QUALIFY row_number() OVER w > 1)
SELECT series_id, count(*) FILTER (WHERE ok) AS n,
  avg(abs(actual - predicted) / actual) FILTER (WHERE ok) AS mape,
  avg(abs(actual - predicted) / abs(actual)) FILTER (WHERE ok) AS mape_abs
FROM (SELECT *, actual IS NOT NULL AND predicted IS NOT NULL AND actual <> 0 AS ok FROM nf) GROUP BY series_id
""")

HORIZON_METRICS_SQL = on_monthly_last("""
, p AS (SELECT m.series_id, h, m.value AS pred, lead(m.value, h) OVER (PARTITION BY m.series_id, h ORDER BY m.ts) AS act
        FROM m, range(1, 7) t(h)),
q AS (SELECT * FROM p WHERE pred IS NOT NULL AND act IS NOT NULL),
g AS (SELECT series_id, CAST(h AS INTEGER) AS horizon, pred, act FROM q UNION ALL SELECT series_id, 0, pred, act FROM q)
SELECT series_id, horizon, count(*) AS n, avg(abs(act - pred)) AS mae,
  avg(abs(act - pred) / act) FILTER (WHERE act <> 0) AS mape, sqrt(avg((act - pred) ^ 2)) AS rmse
FROM g GROUP BY series_id, horizon
""")

CATALOG_SERIES_SQL = f"""
SELECT lr.series_id, lr.obs_date, lr.value, trim(c.name) AS name, upper(trim(c.frequency)) AS frequency, c.non_stationary
FROM ({LATEST_RELEASE_SQL}) lr JOIN series_catalog c ON c.code = lr.series_id
"""

RELEASE_INGEST_SQL = """
SELECT DISTINCT r.series_id, r.obs_date, r.vintage, CASE WHEN (isnan(r.value) OR CAST(r.value AS VARCHAR) = 'nan') THEN NULL ELSE r.value END AS value,
       r.status, r.released_at
FROM releases r WHERE r.series_id IN (SELECT code FROM series_catalog)
"""

SERIES_EXPORT_SQL = f"""
SELECT series_id, count(*) AS n_rows, min(obs_date) AS first_obs, max(obs_date) AS last_obs
FROM ({LATEST_RELEASE_SQL}) GROUP BY series_id
"""

MINMAX_SCALE_SQL = on_monthly_last("""
, b AS (SELECT series_id, min(value) AS mn, max(value) AS mx FROM m WHERE ts <= DATE '2024-12-31' GROUP BY series_id)
SELECT m.series_id, m.ts, m.value,
  CASE WHEN m.value IS NULL OR b.mn IS NULL THEN NULL WHEN b.mx = b.mn THEN 0.0
       ELSE (m.value - b.mn) / (b.mx - b.mn) END AS scaled, b.mn, b.mx
FROM m LEFT JOIN b USING (series_id)
""")

STANDARD_SCALE_SQL = on_monthly_last("""
, b AS (SELECT series_id, avg(value) AS mu, stddev_pop(value) AS sd FROM m WHERE ts <= DATE '2024-12-31' GROUP BY series_id)
SELECT m.series_id, m.ts, m.value,
  CASE WHEN m.value IS NULL OR b.sd IS NULL THEN NULL WHEN b.sd = 0 THEN 0.0 ELSE (m.value - b.mu) / b.sd END AS scaled,
  b.mu, b.sd
FROM m LEFT JOIN b USING (series_id)
""")


def _ewm(x: str, alpha: float, partition: str, order: str) -> str:
    return ewm_sql(x, alpha, partition, order)


EWMA_SQL = on_monthly_last(f"""
SELECT series_id, ts, value, {_ewm('value', 1.0 / 7.0, 'series_id', 'ts')} AS ewm FROM m
""")

_AR = f"""
, l AS (SELECT *, lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3
        FROM m WINDOW w AS (PARTITION BY series_id ORDER BY ts)),
f AS (SELECT *,
  CASE WHEN count(lag_1) OVER w3 = 3 THEN avg(lag_1) OVER w3 END AS mean_3,
  CASE WHEN count(lag_1) OVER w6 = 6 THEN avg(lag_1) OVER w6 END AS mean_6,
  CASE WHEN count(lag_1) OVER w12 = 12 THEN avg(lag_1) OVER w12 END AS mean_12,
  {_ewm('lag_1', 0.25, 'series_id', 'ts')} AS ewm_3, {_ewm('lag_1', 1.0 / 7.0, 'series_id', 'ts')} AS ewm_6,
  lag_1 - lag(lag_1, 2) OVER w AS diff_2, lag_1 - lag(lag_1, 3) OVER w AS diff_3, lag_1 - lag(lag_1, 6) OVER w AS diff_6,
  lag_1 - lag(lag_1, 9) OVER w AS diff_9, lag_1 - lag(lag_1, 12) OVER w AS diff_12
  FROM l WINDOW w AS (PARTITION BY series_id ORDER BY ts),
    w3 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
    w6 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
    w12 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT series_id, ts, MAP {{'lag_1': lag_1, 'lag_2': lag_2, 'lag_3': lag_3, 'mean_3': mean_3, 'mean_6': mean_6,
  'mean_12': mean_12, 'ewm_3': ewm_3, 'ewm_6': ewm_6, 'diff_2': diff_2, 'diff_3': diff_3, 'diff_6': diff_6,
  'diff_9': diff_9, 'diff_12': diff_12}} AS features FROM f
"""
AUTOREGRESSIVE_FEATURES_SQL = on_monthly_last(_AR)

_MONTHLY_CODES = """
SELECT DISTINCT c.code AS series_id FROM series_catalog c
WHERE upper(trim(c.frequency)) = 'M' AND c.code IN (SELECT series_id FROM releases)
"""

_GRID = f"""
, codes AS ({_MONTHLY_CODES}),
d AS (SELECT DISTINCT ts FROM m WHERE series_id IN (SELECT series_id FROM codes)),
g AS (SELECT d.ts, c.series_id, m.value FROM d, codes c LEFT JOIN m ON m.series_id = c.series_id AND m.ts = d.ts)
"""

WIDE_PANEL_SQL = on_monthly_last(_GRID + """
SELECT ts, map_from_entries(list((series_id, value) ORDER BY series_id)) AS "values" FROM g GROUP BY ts
""")

TO_LONG_SQL = on_monthly_last(_GRID + """
SELECT ts, series_id, value FROM g
""")

SCORING_ROWS_SQL = on_monthly_last(_GRID + """
, f AS (SELECT ts, series_id, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM g),
top AS (SELECT ts FROM d ORDER BY ts DESC LIMIT 10)
SELECT ts, map_from_entries(list((series_id, value) ORDER BY series_id)) AS "values"
FROM f WHERE ts IN (SELECT ts FROM top) GROUP BY ts
""")

LABEL_INTERVALS_SQL = f"""
WITH lr AS ({LATEST_RELEASE_SQL}),
dates AS (SELECT DISTINCT obs_date AS ts FROM lr WHERE series_id = (SELECT series_id FROM (
  SELECT c.code AS series_id, r.n FROM (SELECT DISTINCT code FROM series_catalog) c
  JOIN (SELECT series_id, count(DISTINCT obs_date) AS n FROM releases GROUP BY series_id) r ON r.series_id = c.code
  ORDER BY r.n DESC, c.code LIMIT 1)))
SELECT ts, CASE WHEN EXISTS (SELECT 1 FROM recession_intervals i WHERE i.start_date <= dates.ts
                             AND (i.end_date IS NULL OR dates.ts <= i.end_date)) THEN 1 ELSE 0 END AS label
FROM dates
"""
