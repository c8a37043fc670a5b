"""Training corpus from raw documents: identify languages, drop near duplicates and test items, mask, mix.

Each stage takes the documents that the one before has kept and returns them with the same columns, whatever their
names. The last adds how much of each document the mix takes. ``run`` writes every stage's result to the shared folder in
between. NULL texts count as empty, NULL ids and sources as values of their own, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.llm import contained, jaccard, language, mixing, private
from tempora.llm.native import words
from tempora.llm.queries import held_out, table
from tempora.llm.shared import text_key, written


#: A document stays if one language holds this share of its words, so mixed texts do, and those in an unknown language go.
LEAST_SHARE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the learned languages, repeated rows included. Those without a letter, such as NULL texts, go."""
    model = language.train(docs.where(F.col("doc_id").isNotNull() & ~held_out()).select("text", "lang"))
    found = language.identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SHARE)).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, or any one of rows that repeat it."""
    return jaccard.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; repeated rows all stay or all go, NULL texts stay."""
    return contained.without_items(docs, table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked in their texts and the length brought up to date."""
    return private.mask_private(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix of sources uses, with ``size`` and ``taken`` in words.

    If the documents have a column of either name, it stays, and the new one is called ``mix_size`` or ``mix_taken``.
    Rows that repeat both id and text share what the mix takes of them evenly; those left with nothing go.
    """
    row = text_key(F.concat_ws(" ", "doc_id", "text"))
    size, taken = (f"mix_{n}" if n in docs.columns else n for n in ("size", "taken"))
    used = mixing.mix_sources(docs.withColumn("_row", row), F.size(words("text")), doc_id="_row")
    used = used.groupBy("_row").agg(F.max("size").alias(size), F.sum("taken").alias("_sum"), F.count("*").alias("_rows")).where("_sum > 0")
    rows = docs.withColumn("_row", row).withColumn("_turn", F.row_number().over(Window.partitionBy("_row").orderBy("_row"))).join(used, "_row")
    share = F.floor(F.col("_sum") / F.col("_rows")) + (F.col("_turn") <= F.col("_sum") % F.col("_rows")).cast("long")
    return rows.withColumn(taken, share).where(F.col(taken) > 0).select(*docs.columns, size, taken)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents below ``folder``; each starts from the written result of the one before."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
