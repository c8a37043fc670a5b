"""Vector autoregression and unit-root jobs over the monthly panel of the busiest series."""

from __future__ import annotations

from pyspark.sql import functions as F

from tempora.operators import adf as adf_op
from tempora.operators import reshape as rs
from tempora.operators import var as var_op
from tempora.operators.windows import difference_col
from tempora.plans import params, series
from tempora.sources.tables import read_raw

VAR_ORDER, VAR_SERIES = 2, 3


def var_codes(spark, base) -> list[str]:
    """The three catalogued monthly series with the most observations."""
    return params.monthly_codes(spark, base, VAR_SERIES)


def var_panel(spark, base, codes):
    wide = rs.wide_panel(series.monthly_last(spark, base), "series_id", "ts", "value", codes)
    return var_op.complete_panel(wide, "ts", codes)


def var_fit(spark, base):
    codes = var_codes(spark, base)
    coefs, _ = var_op.var_fit(var_panel(spark, base, codes), "ts", codes, VAR_ORDER)
    return coefs


def residual_autocorrelation(spark, base):
    codes = var_codes(spark, base)
    _, resid = var_op.var_fit(var_panel(spark, base, codes), "ts", codes, VAR_ORDER)
    return var_op.residual_autocorrelation(resid, "ts", 10)


def var_order_selection(spark, base):
    codes = var_codes(spark, base)
    return var_op.var_order_selection(var_panel(spark, base, codes), "ts", codes, 15)


def var_forecast(spark, base):
    codes = var_codes(spark, base)
    panel = var_panel(spark, base, codes)
    coefs, _ = var_op.var_fit(panel, "ts", codes, VAR_ORDER)
    return var_op.var_forecast(panel, "ts", codes, coefs, VAR_ORDER, 5)


def adf_test(spark, base):
    m = series.monthly_last(spark, base).where(F.col("value").isNotNull())
    return adf_op.adf_test(m, ["series_id"], "ts", "value")


def stationarity_audit(spark, base):
    """Unit-root tests of each catalogued series and its 12-month difference, beside the catalogue's own flag."""
    catalogue = read_raw(spark, base, "series_catalog").groupBy(F.col("code").alias("series_id")).agg(F.max("non_stationary").alias("flag"))
    monthly = series.monthly_last(spark, base).join(catalogue, "series_id")
    both = F.explode(F.array(F.struct(F.lit("level").alias("form"), F.col("value").alias("x")), F.struct(F.lit("diff").alias("form"), F.col("change").alias("x"))))
    rows = monthly.withColumn("change", difference_col(F.col("value"), 12, ["series_id"], "ts")).select("series_id", "ts", both.alias("row")).select("series_id", "ts", "row.*")
    tests = adf_op.adf_test(rows.where("x is not null"), ["series_id", "form"], "ts", "x", spare=0).where("stat is not null")
    of = lambda form, c: F.max(F.when(F.col("form") == form, c))
    tests = tests.withColumn("critical", adf_op.critical_value("nobs")).groupBy("series_id").agg(
        *(of(form, F.col(c)).alias(f"{form}_{c}") for form in ("level", "diff") for c in ("stat", "critical")))
    out = monthly.select("series_id", "flag").distinct().join(tests, "series_id", "left")
    needs, cured = F.col("level_stat") >= F.col("level_critical"), F.col("diff_stat") < F.col("diff_critical")
    return out.select("series_id", "level_stat", "level_critical", "diff_stat", "diff_critical", needs.alias("needs_difference"), cured.alias("cured"), "flag", (needs == F.col("flag")).alias("agrees"))
