"""More release-series jobs against SQL: EWMA, feature maps, wide panels and interval labels."""

from __future__ import annotations

import pytest

from tempora.plans import series
from tempora.plans import series_sql as q
from tests.oracle import assert_same, run_sql

CASES = {
    "ewma": (series.ewma, q.EWMA_SQL, ["series_id", "ts"]),
    "autoregressive_features": (series.autoregressive_features, q.AUTOREGRESSIVE_FEATURES_SQL, ["series_id", "ts"]),
    "wide_panel": (series.wide_panel, q.WIDE_PANEL_SQL, ["ts"]),
    "to_long": (series.to_long, q.TO_LONG_SQL, ["ts", "series_id"]),
    "scoring_rows": (series.scoring_rows, q.SCORING_ROWS_SQL, ["ts"]),
    "label_intervals": (series.label_intervals, q.LABEL_INTERVALS_SQL, ["ts"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, folder):
    fn, sql, keys = CASES[name]
    base = data_dir / folder
    n = assert_same(fn(spark, str(base)), run_sql(base, sql), keys, tol=1e-9)
    assert n > 0


def test_export_publishes_versions_without_overwriting(spark, tmp_path):
    import datetime as dt

    from tempora.sources.export import current_export, export_series_csv, read_series_csv
    out = str(tmp_path / "export")
    first = spark.createDataFrame([("a #1", dt.date(2020, 1, 31), 1.0), ("b", dt.date(2020, 2, 29), None)],
                                  "series_id string, obs_date date, value double")
    v1 = export_series_csv(spark, first, out)
    assert current_export(spark, out) == v1
    v2 = export_series_csv(spark, first.where("series_id = 'b'"), out)
    assert current_export(spark, out) == v2 != v1
    back = sorted(tuple(r) for r in read_series_csv(spark, v1).collect())
    assert back == [("a #1", dt.date(2020, 1, 31), 1.0), ("b", dt.date(2020, 2, 29), None)]
    assert [tuple(r) for r in read_series_csv(spark, current_export(spark, out)).collect()] == [
        ("b", dt.date(2020, 2, 29), None)]
