"""A table that a stream keeps in whole versions.

Each micro-batch writes the next version to a folder of its own and then appends one row to the log of commits. Readers
see the last logged version only, never a half-written one. The log also tells which batches of a stream are in the
table, so a batch that is replayed after a stop changes nothing. A stream keeps its id as long as its checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version long, stream string, batch long, folder string"


def commits(spark: SparkSession, store: str) -> DataFrame:
    """The log of ``store``: one row per version."""
    try:
        return spark.read.schema(_LOG).parquet(f"{store}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def read_version(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The table as of the last commit; empty before the first."""
    last = commits(spark, store).orderBy(F.desc("version")).first()
    return spark.read.schema(schema).parquet(f"{store}/{last['folder']}") if last else spark.createDataFrame([], schema)


def merge_version(store: str, schema: str, batch: DataFrame, batch_id: int, stream: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
    """Write ``merge(last version, batch)`` as the next version; returns False if ``stream`` has committed this batch."""
    spark = batch.sparkSession
    log = commits(spark, store)
    version, done = log.agg(F.max("version"), F.max(F.when(F.col("stream") == stream, F.col("batch")))).first()
    if done is not None and batch_id <= done:
        return False
    folder = f"version-{uuid.uuid4().hex}"
    merge(read_version(spark, store, schema), batch).write.parquet(f"{store}/{folder}")
    row = [(0 if version is None else version + 1, stream, batch_id, folder)]
    spark.createDataFrame(row, _LOG).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def merge_stream(stream: DataFrame, store: str, schema: str, checkpoint: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge all that the stream has not processed yet, batch by batch, and return the table as it is then."""
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_version(store, schema, batch, batch_id, stream_id, merge)

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_version(spark, store, schema)
