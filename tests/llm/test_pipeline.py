"""The stages of the corpus pipeline on small made-up documents with NULLs, repeated rows and columns that clash in name."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, taken string, key string, kind string"
PARTS = {"aa": ["ka", "lo", "mi"], "bb": ["scht", "ung", "pf"]}


def prose(lang: str, seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(PARTS[lang], k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [(prose(lang, i, 60), lang) for i in range(60) for lang in PARTS]
    texts += [(texts[0][0], "aa"), (texts[0][0] + " more", "aa"), (None, "aa"), ("", None), ("12 34 !", None), (texts[4][0] + " a@b.example.com", None)]
    rows = [(i, t, x, "s1" if i % 3 else None, len(t or ""), "a", "b", "c", "d", "e") for i, (t, x) in enumerate(texts)]
    return [*rows, rows[10], (None, *rows[11][1:])]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    """A folder of tables; the benchmark has one item, part of document 20."""
    path = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(rows[20][1].split()[10:40])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def stage(spark, name, rows, folder):
    found = dict(pipeline.STAGES)[name](spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert found.columns[:10] == [c.split()[0] for c in SCHEMA.split(", ")]
    return [tuple(r) for r in found.collect()]


def test_language_keeps_known_ones_and_drops_the_rest(spark, rows, folder):
    assert sorted(stage(spark, "language", rows, folder), key=str) == sorted((r for r in rows if r[0] not in (122, 123, 124)), key=str)


def test_one_of_each_group_of_near_duplicates_stays(spark, rows, folder):
    kept = stage(spark, "near duplicates", rows, folder)
    ids = [r[0] for r in kept]
    assert len(ids) == len(set(ids)) and {120, 121, 125, None}.isdisjoint(ids) and {0, 4, 10, 11, 122, 124} <= set(ids) and set(kept) <= set(rows)


def test_documents_with_benchmark_items_go(spark, rows, folder):
    assert sorted(stage(spark, "benchmark", rows, folder), key=str) == sorted((r for r in rows if r[0] != 20), key=str)


def test_personal_data_is_masked(spark, rows, folder):
    got = sorted(stage(spark, "personal data", rows, folder), key=str)
    masked = [r if r[0] != 125 else (125, r[1].replace("a@b.example.com", "<email>"), *r[2:]) for r in rows]
    assert got == sorted(((*r[:4], None if r[1] is None else len(r[1]), *r[5:]) for r in masked), key=str)


def test_mix_keeps_columns_and_never_multiplies_rows(spark, rows, folder):
    found = pipeline.mixed(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert found.columns[10:] == ["mix_size", "mix_taken"]
    got = found.collect()
    words = sum(len((r[1] or "").split()) for r in rows)
    assert all(0 < r["mix_taken"] <= 2 * r["mix_size"] for r in got) and len([r for r in got if r["doc_id"] == 10]) <= 2
    assert abs(sum(r["mix_taken"] for r in got) / (1.5 * words) - 1) < 0.05


def test_all_stages_in_turn_and_without_documents(spark, folder, tmp_path):
    assert 80 < pipeline.run(spark, folder).count() < 120
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
