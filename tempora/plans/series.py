"""Jobs over the release history of coded series. Each takes (spark, base folder).

They read the landed tables, take the newest release of every observation,
regularise calendars and derive row-counting features, all in one Spark plan
for every series at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators import calendars as cal
from tempora.operators import evaluate as ev
from tempora.operators import reshape as rs
from tempora.operators import stats as st
from tempora.operators import windows as wn
from tempora.operators.joins import sized_broadcast
from tempora.plans import params
from tempora.session import fresh_path
from tempora.sources import releases as rel
from tempora.sources.tables import SCHEMAS, read_raw, read_table
from tempora.streaming.upsert import run_upsert

K = ["series_id"]


def latest(spark: SparkSession, base: str) -> DataFrame:
    """Newest value of every (series_id, obs_date)."""
    return rel.latest_release(read_raw(spark, base, "releases")).select("series_id", "obs_date", "vintage", "value")


def release_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Newest values kept in a stored table: the release files arrive as a stream and are merged batch by batch."""
    # Streams read folders or patterns; this one also finds a table that is a single file.
    landed = f"{base.rstrip('/')}/releases.parque[t]"
    return run_upsert(spark, landed, fresh_path(spark, "latest-values"), fresh_path(spark, "upsert-checkpoint"))


def _obs(spark, base) -> DataFrame:
    return latest(spark, base).select("series_id", "obs_date", "value")


def _resampled(spark, base, freq, how) -> DataFrame:
    return cal.resample(_obs(spark, base), K, "obs_date", "value", freq, how)


def monthly_last(spark, base):
    """Month-end calendar holding each month's last non-null value."""
    return _resampled(spark, base, "month_end", "last")


def monthly_mean(spark, base):
    """Month-start calendar holding each month's mean."""
    return _resampled(spark, base, "month_start", "mean")


def quarterly_mean(spark, base):
    """Quarter-end calendar holding each quarter's mean."""
    return _resampled(spark, base, "quarter_end", "mean")


def quarterly_sum(spark, base):
    """Quarter-end calendar holding each quarter's sum, 0 when empty."""
    return _resampled(spark, base, "quarter_end", "sum")


def business_day_last(spark, base):
    """Business-day calendar; weekend rows count for the Friday before."""
    return _resampled(spark, base, "business_day", "last")


def forward_fill(spark, base):
    return cal.forward_fill(_obs(spark, base), K, "obs_date", ["value"])


def backward_fill(spark, base):
    return cal.backward_fill(_obs(spark, base), K, "obs_date", ["value"])


def interpolate_linear(spark, base):
    return cal.interpolate_linear(_obs(spark, base), K, "obs_date", "value")


def upsample_monthly(spark, base):
    """Quarterly catalogued series turned monthly by linear interpolation."""
    q = rel.catalogued_codes(read_raw(spark, base, "series_catalog"), "Q")
    obs = _obs(spark, base).join(sized_broadcast(q.distinct(), 2_000_000), "series_id", "left_semi")
    return cal.upsample_monthly(obs, K, "obs_date", "value").select("series_id", "ts", "value")


def shift_month_start(spark, base):
    return cal.shift_month_start(_obs(spark, base), "obs_date").select("series_id", "obs_date", "shifted", "value")


def lag_features(spark, base):
    return wn.lags(monthly_last(spark, base), K, "ts", "value", (1, 2, 3))


def lead_targets(spark, base):
    return wn.lead_targets(monthly_last(spark, base), K, "ts", "value")


def difference(spark, base):
    return wn.difference(monthly_last(spark, base), K, "ts", "value", 12)


def pct_change(spark, base):
    return wn.pct_change(monthly_last(spark, base), K, "ts", "value", 12, 100.0)


def log_difference(spark, base):
    return wn.log_difference(monthly_last(spark, base), K, "ts", "value")


def rolling_mean(spark, base):
    return wn.rolling_mean(monthly_last(spark, base), K, "ts", "value", 3, out="mean_n")


def rolling_std(spark, base):
    return wn.rolling_std(monthly_last(spark, base), K, "ts", "value", 12, out="std_n")


def ewma(spark, base):
    """EWMA with centre of mass 6 of every monthly series."""
    return wn.ewma(monthly_last(spark, base), K, "ts", "value", out="ewm", com=6)


def window_vectors(spark, base):
    return wn.window_vectors(monthly_last(spark, base), K, "ts", "value", 5)


def autoregressive_features(spark, base):
    """The 13-feature preset of every monthly series as a map column."""
    return wn.autoregressive_features(monthly_last(spark, base), K, "ts", "value", preset=13)


def make_stationary(spark, base):
    flags = read_raw(spark, base, "series_catalog").select(F.col("code").alias("series_id"), "non_stationary")
    return wn.make_stationary(monthly_last(spark, base), sized_broadcast(flags.distinct(), 2_000_000),
                              K, "ts", "value").select("series_id", "ts", "out")


def fill_mean(spark, base):
    return wn.fill_mean(monthly_last(spark, base), K, "value")


def extend_future(spark, base):
    return cal.extend_future(monthly_last(spark, base), K, "ts", "value", 3)


def naive_forecast(spark, base):
    return ev.naive_forecast(monthly_last(spark, base), K, "ts", "value")


def time_split(spark, base):
    return ev.time_split(monthly_last(spark, base), K, "ts", fraction=0.7).select("series_id", "ts", "row_num", "split")


def expanding_folds(spark, base):
    return ev.expanding_folds(monthly_last(spark, base), K, "ts", k=10)


def _labelled_naive(spark, base):
    m = monthly_last(spark, base)
    split = ev.time_split(m, K, "ts", fraction=0.7).select("series_id", "ts", "split")
    return ev.naive_forecast(m, K, "ts", "value").join(split, ["series_id", "ts"])


def error_metrics(spark, base):
    """MSE, RMSE, MAE and R^2 of naive forecasts by train, test and full rows."""
    return ev.error_metrics(_labelled_naive(spark, base), K)


def mape(spark, base):
    return ev.mape(naive_forecast(spark, base), K)


def horizon_metrics(spark, base):
    return ev.horizon_metrics(monthly_last(spark, base), K, "ts", "value")


def catalog_series(spark, base):
    return rel.catalog_series(_obs(spark, base), read_raw(spark, base, "series_catalog"))


def minmax_scale(spark, base):
    m = monthly_last(spark, base)
    out = st.minmax_scale(m, K, "value", F.col("ts") <= F.lit(params.TRAIN_CUT).cast("date"), 0.0, 1.0)
    return out.select("series_id", "ts", "value", "scaled", "mn", "mx")


def standard_scale(spark, base):
    m = monthly_last(spark, base)
    out = st.standard_scale(m, K, "value", F.col("ts") <= F.lit(params.TRAIN_CUT).cast("date"))
    return out.select("series_id", "ts", "value", "scaled", "mu", "sd")


def release_ingest(spark, base):
    """Validated releases: quarantine uncatalogued rows, write clean rows by series, read them back."""
    out, bad = fresh_path(spark, "releases_clean"), fresh_path(spark, "releases_quarantine")
    rel.ingest_releases(read_raw(spark, base, "releases"), read_raw(spark, base, "series_catalog"), out, bad)
    return (spark.read.schema(SCHEMAS["releases"]).parquet(out)
            .select("series_id", "obs_date", "vintage", "value", "status", "released_at"))


def series_export(spark, base):
    """Latest values written as CSV per series; the report is computed from the files read back."""
    from tempora.sources.export import export_series_csv, read_series_csv
    path = export_series_csv(spark, _obs(spark, base), fresh_path(spark, "series_export"))
    back = read_series_csv(spark, path)
    return back.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("obs_date").alias("first_obs"),
                                         F.max("obs_date").alias("last_obs"))


def wide_panel(spark, base):
    """Every catalogued monthly series aligned on month ends, one map entry per code."""
    codes = sorted(params.monthly_codes(spark, base))
    return rs.wide_panel(monthly_last(spark, base), "series_id", "ts", "value", codes)


def to_long(spark, base):
    return rs.to_long(wide_panel(spark, base), "ts")


def scoring_rows(spark, base):
    """The ten newest rows of the monthly panel, ragged edge forward filled."""
    codes = sorted(params.monthly_codes(spark, base))
    return rs.scoring_rows(monthly_last(spark, base), "series_id", "ts", "value", codes, n=10)


def label_intervals(spark, base):
    """Contraction labels on the observation dates of the busiest catalogued series."""
    from tempora.operators.joins import label_intervals as label
    code = params.busiest_code(spark, base)
    dates = _obs(spark, base).where(F.col("series_id") == code).select(F.col("obs_date").alias("ts")).distinct()
    return label(dates, read_raw(spark, base, "recession_intervals"), "ts", "label")
