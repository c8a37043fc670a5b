"""Reshaping between long series and wide panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def wide_panel(df: DataFrame, name: str, ts: str, value: str, codes: list[str], out: str = "values") -> DataFrame:
    """One row per date (union of the listed series' dates) with a map code -> value.

    Every listed code is a map key, in the order given, NULL where the series has no value. A row with a NULL value
    adds its date and hides no other value. Codes are data, not columns of the plan, so thousands of them will do.
    """
    cells = df.where(F.col(name).isin(codes)).groupBy(ts, F.col(name).alias("_code")).agg(F.first(value, ignorenulls=True).cast("double").alias("_value"))
    if not codes:
        return cells.select(ts).distinct().withColumn(out, F.create_map().cast("map<string,double>"))
    grid = cells.select(ts).distinct().select(ts, F.posexplode(F.lit(codes)).alias("_place", "_code"))
    rows = F.sort_array(F.collect_list(F.struct("_place", "_code", "_value")))
    entries = F.transform(rows, lambda r: F.struct(r["_code"], r["_value"]))
    return grid.join(cells, [ts, "_code"], "left").groupBy(ts).agg(F.map_from_entries(entries).alias(out))


def to_long(panel: DataFrame, ts: str, values: str = "values", name: str = "series_id",
            value: str = "value") -> DataFrame:
    """One row per date and map key, NULL cells kept."""
    return panel.select(ts, F.explode(values).alias(name, value))


def scoring_rows(df: DataFrame, name: str, ts: str, value: str, codes: list[str], n: int = 10,
                 out: str = "values") -> DataFrame:
    """The n newest panel rows after forward filling every series down all panel dates.

    The pivoted panel has a cell for every listed code on every panel date;
    unpivoted, it is filled per series (a window bounded by the calendar), and
    only the n newest dates are pivoted back into maps.
    """
    cells = to_long(wide_panel(df, name, ts, value, codes), ts, "values", name, value)
    w = Window.partitionBy(name).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    filled = cells.withColumn(value, F.last(value, ignorenulls=True).over(w))
    newest = filled.select(ts).distinct().orderBy(F.col(ts).desc()).limit(n)
    kept = filled.join(F.broadcast(newest), ts, "left_semi")
    return wide_panel(kept, name, ts, value, codes, out)


def last_rows(df: DataFrame, keys: list[str], ts: str, n: int) -> DataFrame:
    """The newest n rows of every key (all rows of a shorter key)."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def first_rows(df: DataFrame, keys: list[str], ts: str, n: int) -> DataFrame:
    """The oldest n rows of every key (all rows of a shorter key)."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def top_k(df: DataFrame, score: str, name: str, k: int, out: str = "rank") -> DataFrame:
    """The k rows with the largest non-zero score, ties broken by name, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a take-ordered: each partition keeps its
    own k best before one merge, so at most k rows per partition move. The
    ranking window then spans those k rows only.
    """
    order = [F.col(score).desc(), F.col(name).asc()]
    best = df.where(F.col(score) > 0).orderBy(*order).limit(k)
    return best.withColumn(out, F.row_number().over(Window.orderBy(*order)))
