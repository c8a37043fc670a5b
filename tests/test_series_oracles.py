"""Release-series jobs against their SQL statements, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from tempora.plans import series
from tempora.plans import series_sql as q
from tests.oracle import assert_same, run_sql

CASES = {
    "latest_release": (series.latest, q.LATEST_RELEASE_SQL, ["series_id", "obs_date"]),
    "release_upsert": (series.release_upsert, q.LATEST_RELEASE_SQL, ["series_id", "obs_date"]),
    "monthly_last": (series.monthly_last, q.MONTHLY_LAST_SQL, ["series_id", "ts"]),
    "monthly_mean": (series.monthly_mean, q.MONTHLY_MEAN_SQL, ["series_id", "ts"]),
    "quarterly_mean": (series.quarterly_mean, q.QUARTERLY_MEAN_SQL, ["series_id", "ts"]),
    "quarterly_sum": (series.quarterly_sum, q.QUARTERLY_SUM_SQL, ["series_id", "ts"]),
    "business_day_last": (series.business_day_last, q.BUSINESS_DAY_LAST_SQL, ["series_id", "ts"]),
    "forward_fill": (series.forward_fill, q.FORWARD_FILL_SQL, ["series_id", "obs_date"]),
    "backward_fill": (series.backward_fill, q.BACKWARD_FILL_SQL, ["series_id", "obs_date"]),
    "interpolate_linear": (series.interpolate_linear, q.INTERPOLATE_LINEAR_SQL, ["series_id", "obs_date"]),
    "upsample_monthly": (series.upsample_monthly, q.UPSAMPLE_MONTHLY_SQL, ["series_id", "ts"]),
    "shift_month_start": (series.shift_month_start, q.SHIFT_MONTH_START_SQL, ["series_id", "obs_date"]),
    "lag_features": (series.lag_features, q.LAG_FEATURES_SQL, ["series_id", "ts"]),
    "lead_targets": (series.lead_targets, q.LEAD_TARGETS_SQL, ["series_id", "ts"]),
    "difference": (series.difference, q.DIFFERENCE_SQL, ["series_id", "ts"]),
    "pct_change": (series.pct_change, q.PCT_CHANGE_SQL, ["series_id", "ts"]),
    "log_difference": (series.log_difference, q.LOG_DIFFERENCE_SQL, ["series_id", "ts"]),
    "rolling_mean": (series.rolling_mean, q.ROLLING_MEAN_SQL, ["series_id", "ts"]),
    "rolling_std": (series.rolling_std, q.ROLLING_STD_SQL, ["series_id", "ts"]),
    "window_vectors": (series.window_vectors, q.WINDOW_VECTORS_SQL, ["series_id", "ts"]),
    "fill_mean": (series.fill_mean, q.FILL_MEAN_SQL, ["series_id", "ts"]),
    "make_stationary": (series.make_stationary, q.MAKE_STATIONARY_SQL, ["series_id", "ts"]),
    "extend_future": (series.extend_future, q.EXTEND_FUTURE_SQL, ["series_id", "ts"]),
    "naive_forecast": (series.naive_forecast, q.NAIVE_FORECAST_SQL, ["series_id", "ts"]),
    "time_split": (series.time_split, q.TIME_SPLIT_SQL, ["series_id", "ts"]),
    "expanding_folds": (series.expanding_folds, q.EXPANDING_FOLDS_SQL, ["series_id", "fold", "ts"]),
    "error_metrics": (series.error_metrics, q.ERROR_METRICS_SQL, ["series_id", "split"]),
    "mape": (series.mape, q.MAPE_SQL, ["series_id"]),
    "horizon_metrics": (series.horizon_metrics, q.HORIZON_METRICS_SQL, ["series_id", "horizon"]),
    "catalog_series": (series.catalog_series, q.CATALOG_SERIES_SQL, ["series_id", "obs_date"]),
    "release_ingest": (series.release_ingest, q.RELEASE_INGEST_SQL, ["series_id", "obs_date", "vintage"]),
    "series_export": (series.series_export, q.SERIES_EXPORT_SQL, ["series_id"]),
    "minmax_scale": (series.minmax_scale, q.MINMAX_SCALE_SQL, ["series_id", "ts"]),
    "standard_scale": (series.standard_scale, q.STANDARD_SCALE_SQL, ["series_id", "ts"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, folder):
    fn, sql, keys = CASES[name]
    base = data_dir / folder
    n = assert_same(fn(spark, str(base)), run_sql(base, sql), keys, tol=1e-9)
    assert n > 0
