"""Jobs over a folder of corpus tables: each reads its whole table, applies one operator and returns its result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import alignment, audit, contained, idfiles, jaccard, language, mixing, private, quality, repeats, tokens, urls, warc
from tempora.llm.native import words
from tempora.llm.shared import text_key, written
from tempora.session import fresh_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without word runs of 35 that occur more than once in the corpus."""
    docs = table(spark, folder, "documents")
    left = repeats.remove_repeats(docs).select("key", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    return docs.select("doc_id", text_key("text").alias("key")).join(left, "key").drop("key")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into compressed web archives and read every record back."""
    path = fresh_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of each document under the 32,000-entry SentencePiece vocabulary, or another ``.model`` file."""
    path = Path(model_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tokens.count_tokens(table(spark, folder, "documents"), path.read_bytes())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return contained.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, never used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out())
    model = language.train(docs.where("doc_id is not null and not held_out").select("text", "lang"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard.near_duplicates(table(spark, folder, "documents")).drop("text_key", "component")


def kept_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass fixed limits and the rules learned from the labelled ones, with their statistics."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    stats = written(quality.text_statistics(docs), "statistics")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    rules = quality.learn_rules(stats.where(~failed).join(labels, "doc_id").drop("doc_id", "base_failed"), "bad")
    stats = stats.withColumn("rule", quality.first_rule(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in each document, with counts of the kinds that stand on their own."""
    found = private.find_private(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*private.BASE))
    return found.select("doc_id", *map(count, private.BASE), F.sha2(private.span_list(base), 256).alias("base_sha256"), private.span_list(F.col("spans")).alias("spans"))


#: Hosts and paths that are always kept or left out.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return urls.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes that weighs sources 3, 1, 2 in turn and has half as many words again."""
    docs = table(spark, folder, "documents")
    return mixing.mix_sources(docs, F.size(words("text"))).drop("source")


def tokenizer_file(name: str) -> Path:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def packed_token_ids(spark: SparkSession, folder: str, tokenizer_json: str | None = None) -> DataFrame:
    """Write the corpus as packed token ids under the 50,000-entry byte-level vocabulary, and read every document back."""
    path = fresh_path(spark, "token-ids")
    definition = Path(tokenizer_json or tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    idfiles.write_ids(table(spark, folder, "documents"), definition, path)
    return idfiles.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the SentencePiece vocabulary cut each document, and how common its pairs of tokens are."""
    definition = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    return alignment.align_tokens(table(spark, folder, "documents"), definition, tokenizer_file("piece_bpe_32k.model").read_bytes())


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language's documents in every order, from a stream over the documents' files."""
    store, checkpoint = fresh_path(spark, "filter-audit"), fresh_path(spark, "filter-audit-checkpoint")
    # Streams read folders or patterns; this one also finds a table that is a single file.
    return audit.audit_filters(spark, f"{folder.rstrip('/')}/documents.parque[t]", table(spark, folder, "labels"), store, checkpoint)
