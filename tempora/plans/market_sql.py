"""SQL statements of what the market jobs compute, for checking them in DuckDB."""

from __future__ import annotations

from tempora.plans.sql_common import ewm_sql, span_alpha
from tempora.plans.series_sql import QUARTER_END


CLOSES_SQL = """
SELECT DISTINCT ticker, ts, CASE WHEN (isnan(value) OR CAST(value AS VARCHAR) = 'nan') THEN NULL ELSE value END AS value
FROM market_history WHERE field = 'close_px'
"""

DAILY_BARS_SQL = """
WITH p AS (SELECT DISTINCT ON (print_id) print_id, ticker, CAST(printed_at AS DATE) AS ts, printed_at,
                  CASE WHEN (isnan(price) OR CAST(price AS VARCHAR) = 'nan') THEN NULL ELSE price END AS price,
                  CASE WHEN (isnan(size) OR CAST(size AS VARCHAR) = 'nan') THEN NULL ELSE size END AS size
           FROM price_prints)
SELECT ticker, ts,
  first(price ORDER BY printed_at, print_id) FILTER (WHERE price IS NOT NULL) AS open,
  max(price) AS high, min(price) AS low,
  first(price ORDER BY printed_at DESC, print_id DESC) FILTER (WHERE price IS NOT NULL) AS close,
  coalesce(sum(size), 0.0) AS volume, count(*) AS n_prints
FROM p GROUP BY ticker, ts
"""

CLEAN_BARS_SQL = f"SELECT * FROM ({DAILY_BARS_SQL}) WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"

TRUE_RANGE_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT ticker, ts, CASE WHEN pc IS NULL THEN high - low
  ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS pc FROM b)
"""

AVERAGE_TRUE_RANGE_SQL = f"""
SELECT ticker, ts, {ewm_sql('tr', span_alpha(15), 'ticker', 'ts')} AS atr FROM ({TRUE_RANGE_SQL})
"""

STARC_BANDS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
t AS (SELECT *, CASE WHEN pc IS NULL THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr
      FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS pc FROM b)),
e AS (SELECT *, {ewm_sql('tr', span_alpha(15), 'ticker', 'ts')} AS atr,
             {ewm_sql('close', span_alpha(5), 'ticker', 'ts')} AS mid FROM t),
u AS (SELECT *, mid + 1.05 * atr AS upper, mid - 1.05 * atr AS lower FROM e)
SELECT ticker, ts, close, mid, upper, lower, upper - lower AS width,
  CASE WHEN upper - lower = 0 THEN NULL ELSE 100.0 * (close - lower) / (upper - lower) END AS position
FROM u
"""

BAND_HIT_RATE_SQL = f"""
WITH s AS ({STARC_BANDS_SQL}), b AS ({CLEAN_BARS_SQL})
SELECT s.ticker, count(*) AS n_days,
  avg(CASE WHEN s.lower < s.close AND s.close < s.upper THEN 1.0 ELSE 0.0 END) AS hit_rate,
  avg(CASE WHEN b.high > s.upper OR b.low < s.lower THEN 1.0 ELSE 0.0 END) AS miss_rate
FROM s JOIN b USING (ticker, ts) GROUP BY s.ticker
"""

TREND_SIGNALS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
e AS (SELECT ticker, ts, close, {ewm_sql('close', span_alpha(30), 'ticker', 'ts')} AS e30,
             {ewm_sql('close', span_alpha(50), 'ticker', 'ts')} AS e50,
             {ewm_sql('close', span_alpha(200), 'ticker', 'ts')} AS e200 FROM b)
SELECT ticker, ts,
  CASE WHEN close > e30 THEN 'Long' ELSE 'Short' END AS signal_30,
  CASE WHEN close = 0 THEN NULL ELSE 100.0 * (close - e30) / close END AS dist_30,
  CASE WHEN close > e50 THEN 'Long' ELSE 'Short' END AS signal_50,
  CASE WHEN close = 0 THEN NULL ELSE 100.0 * (close - e50) / close END AS dist_50,
  CASE WHEN close > e200 THEN 'Long' ELSE 'Short' END AS signal_200,
  CASE WHEN close = 0 THEN NULL ELSE 100.0 * (close - e200) / close END AS dist_200
FROM e
"""

LATEST_SCREEN_SQL = f"""
WITH s AS ({STARC_BANDS_SQL}),
n AS (SELECT ticker, ts, close, position FROM s QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) = 1)
SELECT ticker, ts, close, position,
  CAST(row_number() OVER (ORDER BY position DESC NULLS LAST, ticker) AS INTEGER) AS rank FROM n
"""

FILL_CALENDAR_SQL = """
WITH h AS (SELECT DISTINCT ticker, field, ts, CASE WHEN (isnan(value) OR CAST(value AS VARCHAR) = 'nan') THEN NULL ELSE value END AS value FROM market_history),
b AS (SELECT ticker, field, min(ts) AS lo, max(ts) AS hi FROM h GROUP BY ALL),
s AS (SELECT ticker, field, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ts FROM b)
SELECT s.ticker, s.field, s.ts, last_value(h.value IGNORE NULLS) OVER (PARTITION BY s.ticker, s.field ORDER BY s.ts
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM s LEFT JOIN h USING (ticker, field, ts)
"""

HISTORY_EXTRACT_SQL = """
SELECT DISTINCT ticker, field, ts, CASE WHEN (isnan(value) OR CAST(value AS VARCHAR) = 'nan') THEN NULL ELSE value END AS value FROM market_history
WHERE ticker IN (SELECT ticker FROM instruments)
  AND field IN ('close_px', 'impl_vol_3m') AND ts BETWEEN DATE '2000-01-01' AND DATE '2020-12-31'
"""

VOL_SPIKE_DAYS_SQL = """
WITH v AS (SELECT DISTINCT ticker, ts, value FROM market_history
           WHERE field = 'varswap_12m' AND value IS NOT NULL AND NOT (isnan(value) OR CAST(value AS VARCHAR) = 'nan')),
r AS (SELECT *, count(*) OVER w AS c, avg(value) OVER w AS roll_mean, stddev_samp(value) OVER w AS roll_std
      FROM v WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 89 PRECEDING AND CURRENT ROW))
SELECT ticker, ts, value, roll_mean, roll_std FROM r WHERE c = 90 AND value > roll_mean + 1.0 * roll_std
"""

DAILY_RETURNS_SQL = f"""
WITH c AS ({CLOSES_SQL}),
f AS (SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x FROM c),
l AS (SELECT *, lag(x) OVER (PARTITION BY ticker ORDER BY ts) AS x0 FROM f)
SELECT ticker, ts, CASE WHEN x0 IS NULL OR x0 = 0 THEN NULL ELSE x / x0 - 1 END AS r FROM l
"""

PERIOD_RETURNS_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
b AS (SELECT ticker, {QUARTER_END.replace('obs_date', 'ts')} AS q, sum(r) AS ret FROM r GROUP BY ALL),
bo AS (SELECT ticker, min(q) AS lo, max(q) AS hi FROM b GROUP BY ticker),
s AS (SELECT ticker, last_day(CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE),
                                                       CAST(date_trunc('month', hi) AS DATE), INTERVAL 3 MONTH)) AS DATE)) AS q
      FROM bo)
SELECT s.ticker, s.q AS ts, coalesce(b.ret, 0.0) AS ret FROM s LEFT JOIN b USING (ticker, q)
"""


def density_sql(groups: str, src: str, bins: int = 50, moments: bool = False) -> str:
    """Equal-width density bins of ``r`` per group of ``src``."""
    extra = ", avg(r) AS mean_return, stddev_samp(r) AS std_return" if moments else ""
    return f"""
WITH v AS (SELECT * FROM ({src}) WHERE r IS NOT NULL),
s0 AS (SELECT {groups}, min(r) AS lo0, max(r) AS hi0, count(*) AS n{extra} FROM v GROUP BY {groups}),
s AS (SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END) / {float(bins)} AS width
      FROM s0),
c AS (SELECT {', '.join('v.' + g.strip() for g in groups.split(','))},
             least(CAST(floor((v.r - s.lo) / s.width) AS INTEGER) + 1, {bins}) AS bin, count(*) AS cnt
      FROM v JOIN s USING ({groups}) GROUP BY ALL),
sp AS (SELECT s.*, CAST(b AS INTEGER) AS bin FROM s, range(1, {bins + 1}) t(b))
SELECT sp.*, coalesce(c.cnt, 0) AS count, sp.lo + (sp.bin - 1) * sp.width AS bin_lo, sp.lo + sp.bin * sp.width AS bin_hi,
       coalesce(c.cnt, 0) / (sp.n * sp.width) AS density
FROM sp LEFT JOIN c USING ({groups}, bin)
"""


DENSITY_HISTOGRAM_SQL = f"""
SELECT ticker, bin, bin_lo, bin_hi, count, density FROM ({density_sql('ticker', DAILY_RETURNS_SQL)})
"""

CUTOFF_BACKTEST_SQL = """
WITH c AS (SELECT DISTINCT ticker, ts, value FROM market_history
           WHERE field = 'close_px' AND value IS NOT NULL AND NOT (isnan(value) OR CAST(value AS VARCHAR) = 'nan')),
b AS (SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts FROM c GROUP BY ticker),
k AS (SELECT ticker, CAST(last_ts - INTERVAL 90 DAY - j * INTERVAL 45 DAY AS DATE) AS cutoff, first_ts
      FROM b, range(0, 100000) t(j)
      WHERE last_ts - INTERVAL 90 DAY - j * INTERVAL 45 DAY >= first_ts + INTERVAL 270 DAY),
y AS (SELECT k.ticker, k.cutoff, c.ts, c.value AS y FROM k JOIN c ON c.ticker = k.ticker
      AND c.ts > k.cutoff AND c.ts <= k.cutoff + INTERVAL 90 DAY),
h AS (SELECT k.ticker, k.cutoff, arg_max(c.value, c.ts) AS yhat FROM k JOIN c ON c.ticker = k.ticker AND c.ts <= k.cutoff
      GROUP BY ALL)
SELECT y.ticker, y.cutoff, y.ts, y.y, h.yhat FROM y LEFT JOIN h USING (ticker, cutoff)
"""

BACKTEST_METRICS_SQL = f"""
WITH bt AS ({CUTOFF_BACKTEST_SQL}),
e AS (SELECT ticker, CAST(ts - cutoff AS INTEGER) AS horizon, y - yhat AS err, y FROM bt),
n AS (SELECT ticker, count(*) AS n FROM e GROUP BY ticker),
hs AS (SELECT DISTINCT ticker, horizon FROM e),
cnt AS (SELECT ticker, horizon, count(*) AS c FROM e GROUP BY ALL),
cum AS (SELECT ticker, horizon, sum(c) OVER (PARTITION BY ticker ORDER BY horizon) AS upto,
               sum(c) OVER (PARTITION BY ticker ORDER BY horizon) - c AS before FROM cnt),
pick AS (SELECT h.ticker, h.horizon,
           (SELECT max(c2.horizon) FROM cum c2 WHERE c2.ticker = h.ticker AND c2.horizon <= h.horizon
              AND h.upto - c2.before >= greatest(1, floor(0.1 * n.n))) AS start_h
         FROM cum h JOIN n USING (ticker))
SELECT p.ticker, p.horizon, avg(e.err * e.err) AS mse, sqrt(avg(e.err * e.err)) AS rmse, avg(abs(e.err)) AS mae,
  avg(abs(e.err) / abs(e.y)) FILTER (WHERE e.y <> 0) AS mape
FROM pick p JOIN e ON e.ticker = p.ticker AND e.horizon BETWEEN p.start_h AND p.horizon
WHERE p.start_h IS NOT NULL GROUP BY p.ticker, p.horizon
"""

SPIKE_AFTERMATH_SQL = f"""
WITH c AS (SELECT DISTINCT ticker, ts, value FROM market_history
           WHERE field = 'close_px' AND value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT ticker, ts, unnest([{{'h': 5, 'x': lead(value, 5) OVER w}}, {{'h': 20, 'x': lead(value, 20) OVER w}},
                                 {{'h': 60, 'x': lead(value, 60) OVER w}}]) AS e, value
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY ts)),
r AS (SELECT ticker, ts, e.h AS h, e.x / value - 1 AS r FROM p WHERE e.x IS NOT NULL AND value <> 0),
a AS (SELECT ticker, h, count(*) AS n_days, avg(r) AS mean_any FROM r GROUP BY ALL),
s AS (SELECT v.ticker AS signal, r.ticker, h, count(*) AS n_spikes, avg(r) AS mean_after, avg(CAST(r > 0 AS INTEGER)) AS share_up
      FROM ({VOL_SPIKE_DAYS_SQL}) v JOIN r USING (ts) GROUP BY ALL)
SELECT signal, ticker, h, n_spikes, mean_after, share_up, n_days, mean_any FROM s JOIN a USING (ticker, h)
"""
