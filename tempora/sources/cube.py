"""The labour statistics cube: dimension filters, period parsing and code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("unit", "age", "sex", "geo")

# Period texts: 'YYYY-MM' for most areas, 'YYYYMmm' for some.
DASH_PERIOD = r"^(\d{4})-(\d{2})$"
M_PERIOD = r"^(\d{4})M(\d{2})$"


def parse_period(period: str = "period") -> tuple[F.Column, F.Column]:
    """(month, is_dash_form): first day of the period's month, NULL when the text matches neither form."""
    p = F.col(period)
    dash = p.rlike(DASH_PERIOD)
    mform = p.rlike(M_PERIOD)
    year = F.when(dash, F.regexp_extract(p, DASH_PERIOD, 1)).when(mform, F.regexp_extract(p, M_PERIOD, 1))
    month = F.when(dash, F.regexp_extract(p, DASH_PERIOD, 2)).when(mform, F.regexp_extract(p, M_PERIOD, 2))
    m = month.cast("int")
    valid = m.between(1, 12)
    date = F.when(valid, F.make_date(year.cast("int"), m, F.lit(1)))
    return date, dash


def key_values(spec: str | list[str] | None) -> list[str]:
    """A key such as 'a+b+c' or a list; empty allows every value."""
    if spec is None:
        return []
    if isinstance(spec, str):
        return [v for v in spec.split("+") if v]
    return list(spec)


def cube_extract(cube: DataFrame, unit=None, age=None, sex=None, geo=None, start_month: str | None = None):
    """(rows, quarantine): rows with allowed dimension values on or after the start month.

    When two rows give the same key, the 'YYYY-MM' row wins. Rows whose period
    matches neither form are returned separately with a reason, whatever their dimensions.
    """
    month, dash = parse_period()
    d = cube.withColumn("month", month).withColumn("_dash", dash)
    bad = d.where(F.col("month").isNull()).drop("month", "_dash").withColumn("reason", F.lit("unparseable period"))
    for dim, spec in zip(DIMENSIONS, (unit, age, sex, geo)):
        vals = key_values(spec)
        if vals:
            d = d.where(F.col(dim).isin(vals))
    good = d.where(F.col("month").isNotNull())
    if start_month is not None:
        good = good.where(F.col("month") >= F.to_date(F.lit(start_month + "-01")))
    best = F.max_by(F.struct("value", "obs_flag"), F.col("_dash").cast("int"))
    rows = (good.groupBy(*DIMENSIONS, "month").agg(best.alias("_b"))
            .select(*DIMENSIONS, "month", F.col("_b.value").alias("value"), F.col("_b.obs_flag").alias("obs_flag")))
    return rows, bad


def dimension_codes(cube: DataFrame) -> DataFrame:
    """Every (dimension, code) present, with its row count; one unpivot and one aggregation."""
    long = cube.select(*DIMENSIONS).unpivot([], list(DIMENSIONS), "dimension", "code")
    return long.groupBy("dimension", "code").agg(F.count(F.lit(1)).alias("n_rows"))
