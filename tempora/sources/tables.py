"""Declared schemas of the landed tables and a reader that never infers types.

Readers turn NaN into NULL at the boundary: Spark sorts NaN above every number
and ``NaN > 0`` is true, so a NaN that survives a read corrupts comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

from tempora.functions.columns import nan_to_null


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "price_prints": _schema(("print_id", LongType()), ("ticker", StringType()),
                            ("printed_at", TimestampNTZType()), ("received_at", TimestampNTZType()),
                            ("price", DoubleType()), ("size", DoubleType()),
                            ("venue", StringType()), ("cond", StringType())),
    "instruments": _schema(("ticker", StringType()), ("code", StringType()), ("descr", StringType()),
                           ("asset_class", StringType()), ("currency", StringType()),
                           ("listed_on", DateType()), ("delisted_on", DateType())),
    "market_history": _schema(("ticker", StringType()), ("field", StringType()),
                              ("ts", DateType()), ("value", DoubleType())),
    "series_catalog": _schema(("code", StringType()), ("name", StringType()), ("frequency", StringType()),
                              ("units", StringType()), ("seasonal_adj", StringType()),
                              ("non_stationary", BooleanType()), ("source", StringType()),
                              ("notes", StringType())),
    "releases": _schema(("series_id", StringType()), ("obs_date", DateType()), ("vintage", DateType()),
                        ("value", DoubleType()), ("status", StringType()),
                        ("released_at", TimestampNTZType())),
    "stat_cube": _schema(("unit", StringType()), ("age", StringType()), ("sex", StringType()),
                         ("geo", StringType()), ("period", StringType()), ("value", DoubleType()),
                         ("obs_flag", StringType())),
    "indicator_docs": _schema(("doc_id", LongType()), ("indicator", StringType()), ("page", IntegerType()),
                              ("fetched_at", TimestampNTZType()), ("body", StringType())),
    "recession_intervals": _schema(("label", StringType()), ("start_date", DateType()),
                                   ("end_date", DateType())),
}

# Double columns that may hold NaN in the landed files.
_NAN_COLUMNS = {
    "price_prints": ("price", "size"),
    "market_history": ("value",),
    "releases": ("value",),
    "stat_cube": ("value",),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_stamp(spark: SparkSession, base: str, name: str) -> str:
    """Files, sizes and change times of a table; differs once the table was written anew."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return ",".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files))


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table exactly as landed, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table with its declared schema and NaN turned into NULL."""
    df = read_raw(spark, base, name)
    for c in _NAN_COLUMNS.get(name, ()):
        df = df.withColumn(c, nan_to_null(c))
    return df
