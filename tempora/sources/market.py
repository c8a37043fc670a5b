"""Market inputs: terminal history extracts and daily bars built from trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.operators.joins import sized_broadcast


def history_extract(history: DataFrame, tickers: list[str] | DataFrame, fields: list[str], start=None, end=None,
                    max_tickers: int = 2_000_000) -> DataFrame:
    """Rows of the listed tickers and fields in [start, end], exact copies once, NaN as NULL.

    The field and date filters reach the Parquet scan as pushed filters. Tickers
    given as a list are pushed too; tickers given as a DataFrame (such as the
    instrument table) are semi-joined, broadcast when their counted size allows,
    so a long instrument list never travels through the driver. An empty list
    selects nothing.
    """
    d = history.where(F.col("field").isin(list(fields)))
    if isinstance(tickers, DataFrame):
        d = d.join(sized_broadcast(tickers.select("ticker"), max_tickers), "ticker", "left_semi")
    else:
        d = d.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        d = d.where(F.col("ts") >= F.lit(start).cast("date"))
    if end is not None:
        d = d.where(F.col("ts") <= F.lit(end).cast("date"))
    return d.select("ticker", "field", "ts", "value").dropDuplicates(["ticker", "field", "ts"])


def field_series(history: DataFrame, field: str, drop_null: bool = False) -> DataFrame:
    """One field of the history as (ticker, ts, value), exact copies once."""
    d = history.where(F.col("field") == field).select("ticker", "ts", "value")
    d = d.dropDuplicates(["ticker", "ts"])
    return d.where(F.col("value").isNotNull()) if drop_null else d


def daily_bars(prints: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and print count per instrument and trade date.

    Copies of a print (same print_id) are merged by a first aggregation keyed
    by (ticker, day, print_id), which combines map-side, so a hot instrument is
    spread over its many prints. The second aggregation per (ticker, day) uses
    only decomposable aggregates: open and close are the valid prices with the
    least and greatest (printed_at, print_id), late arrivals included.
    """
    p = prints.select("ticker", F.to_date("printed_at").alias("ts"), "print_id", "printed_at", "price", "size")
    one = (p.groupBy("ticker", "ts", "print_id")
           .agg(F.first("printed_at").alias("printed_at"), F.first("price").alias("price"),
                F.first("size").alias("size")))
    valid = F.col("price").isNotNull()
    order = F.when(valid, F.struct("printed_at", "print_id"))
    return (one.groupBy("ticker", "ts")
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.coalesce(F.sum("size"), F.lit(0.0)).alias("volume"),
                 F.count(F.lit(1)).alias("n_prints")))
