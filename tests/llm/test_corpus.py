"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tempora.llm import contained, jaccard, language, mixing, private, quality, repeats, tokens, urls, warc
from tempora.llm.native import words
from tempora.llm.shared import text_key
from tempora.session import fresh_path


def prose(seed: int, n: int, size: int = 4000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts with copies, edited copies, periodic text, odd white space and NULLs; a column clashes in name."""
    base, shared = prose(1, 300), prose(2, 60)
    edited = [x if i % 60 else "changed" for i, x in enumerate(base)]
    texts = [" ".join(base), " ".join(base), " ".join(edited).upper(), "a b c d " * 40, " ".join(prose(3, 90) + shared), " ".join(shared + prose(4, 90)),
             None, "", " \t\n", "one two", "ONE  two", "x", "é ß " * 50, " ".join(prose(5, 20000, 10**6)), " ".join(prose(6, 34))]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "clash") for i, t in enumerate(texts)] + [(None, " ".join(base), "s1", "clash"), (9, "one two", "s0", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string"), rows


def test_repeats_match_brute_force(corpus):
    docs, rows = corpus
    runs = [(r[0], (r[1] or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[i:i + 35]) for _, w in runs for i in range(len(w) - 34))
    want = Counter()
    for doc, w in runs:
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        want[doc, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    left = repeats.remove_repeats(docs)
    got = docs.select("doc_id", text_key("text").alias("key")).join(left, "key").drop("key").collect()
    assert Counter(map(tuple, got)) == want


def test_near_duplicates_match_brute_force(corpus):
    docs, rows = corpus
    sets = []
    for r in rows:
        w = (r[1] or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    want = Counter((r[0], len(s), min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None))
                   for r, s, g in zip(rows, sets, group))
    assert Counter(tuple(r)[:3] for r in jaccard.near_duplicates(docs).collect()) == want
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where(F.col("text") == rows[0][1]).count() == 1


def test_unlike_texts_with_common_passages_are_not_compared(spark, monkeypatch):
    """Made-up texts of 5 passages each from a pool of 40: any two share a few, none are linked but the planted copy."""
    rng, compared = random.Random(4), []
    pool = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(100)) for _ in range(40)]
    texts = [" ".join(rng.sample(pool, 5)) for _ in range(40)]
    write = jaccard.written

    def watched(df, name):
        out = write(df, name)
        compared.extend([out.count()] if name == "pairs" else [])
        return out

    monkeypatch.setattr(jaccard, "written", watched)
    docs = spark.createDataFrame([*enumerate(texts), (40, texts[7] + " more")], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in jaccard.near_duplicates(docs).collect()} == {i: i for i in range(40)} | {40: 7}
    assert sum(compared) == 1


def test_similar_texts_that_are_not_linked_meet_once(spark, monkeypatch):
    """Made-up texts that each change 5 words of one original: they share most n-grams, yet few are linked."""
    rng, met = random.Random(5), []
    original = [f"w{i}" for i in range(300)]
    texts = [" ".join(f"x{k}y{i}" if i in changed else w for i, w in enumerate(original)) for k in range(60) for changed in [set(rng.sample(range(300), 5))]]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(296)} for t in texts]
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    distinct = DataFrame.distinct

    def counted(df):
        met.append(df.count() if df.columns == ["a", "b"] else 0)
        return distinct(df)

    monkeypatch.setattr(DataFrame, "distinct", counted)
    monkeypatch.setattr(jaccard, "STAR_ROUNDS", 1)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in jaccard.near_duplicates(docs).collect()} == dict(enumerate(group))
    assert 0 < max(met) <= 60 * 59


def test_token_counts_match_the_tokenizer(corpus):
    docs, rows = corpus
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in tokens.count_tokens(docs, model).collect())
    assert got == Counter((r[0], len((r[1] or "").encode()), len(encoder.encode(r[1] or ""))) for r in rows)
    rng, parts = random.Random(1), ["a", " ", "  ", "\n", "\r\n", "▁", "<s>", "é", "中", "tion", "});", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    assert tokens.TokenCounter(model).count(texts) == [len(encoder.encode(t)) for t in texts]


def test_archives_return_what_was_written(spark):
    rows = [(1, "http://a/é", "<p>x</p>"), (2, None, None), (3, "u", "<p>x</p>"), (4, "u\r\nX: y", "é" * 5000), (None, "n", "<p>x</p>"), (5, "", "")]
    path = fresh_path(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == 6 and bytes(got[4]["payload"]).decode() == "é" * 5000 and got[4]["payload_bytes"] == 10000
    assert [(got[k]["record_type"], got[k]["refers_to"]) for k in (1, 3, None, 2, 5)] == [("response", None), ("revisit", 1), ("revisit", 1), ("response", None), ("revisit", 2)]


def test_contained_items_are_found_at_any_place(spark):
    item, long = prose(7, 30), prose(8, 9000, 10**6)
    rows = [(1, " ".join(long[:5000] + item + long[5000:])), (2, " ".join(long)), (3, " ".join(item[:15])), (4, None), (5, " ".join(item).upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item)), (11, "too short"), (12, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contained.contained_items(docs, items).collect()} == {(1, 10), (5, 10)}
    assert {r["doc_id"] for r in contained.without_items(docs, items).collect()} == {2, 3, 4}


def test_items_of_few_words_are_all_found():
    words_of = [prose(100 + i, 60, 10**6) for i in range(400)]
    items = [(i, " ".join(w[20:25 + i % 4])) for i, w in enumerate(words_of)]
    found = contained.ItemIndex(items, 5, 0.8).matches(pa.array([" ".join(w) for w in words_of]))
    assert {(t, i) for t, i, _, _ in found} == {(i, i) for i in range(400)}


def test_languages_of_words_and_texts():
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["scht", "ung", "pf"]}
    make = lambda x, n: " ".join("".join(rng.choices(parts[x], k=3)) for _ in range(n))
    model = language.fit([make(x, 50) for x in "aa bb".split() * 20], "aa bb".split() * 20)
    import pyarrow as pa
    share = language.shares(model, pa.array([make("aa", 200), make("bb", 3), make("aa", 30) + " " + make("bb", 30), None, "12 !"]))
    assert share[0, 0] > 0.95 and share[1, 1] > 0.9 and 0.35 < share[2, 0] < 0.65 and share[3:].sum() == 0


def test_mix_meets_its_targets(corpus):
    docs, rows = corpus
    got = mixing.mix_sources(docs, F.size(words("text"))).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.02 * own[0]["source_size"] + 2


def test_mix_of_more_shards_than_blocks_meets_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", 4)
    docs = spark.range(16000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), (100 + F.col("id") % 100).alias("size"))
    for share in (0.5, 1.5):
        got = mixing.mix_sources(docs, F.col("size"), [1], share).agg(F.sum("taken"), F.first("target")).first()
        assert abs(got[0] / got[1] - 1) < 0.002


def test_url_rules_and_model(spark):
    rows = [(i, f"https://a{i}.good.org/fr/tea") for i in range(20)] + [(i, f"http://b{i}.bad.net/pills") for i in range(20)]
    rows += [(50, "https://x.good.com/fr/tea"), (51, "http://y.bad.com/pills"), (52, None), (53, "no scheme"), (54, "HTTP://Example.NET/en/?q#f")]
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    got = {r["page_id"]: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("page_id >= 50").collect()}
    assert [got[k]["verdict"] for k in range(50, 55)] == ["allow", "block", "allow", "allow", "allow"]
    assert (got[54]["host"], got[54]["path"], got[54]["rule"]) == ("example.net", "/en/", "example.net/en/")


def test_private_data_with_checks_and_context(spark):
    # Invented contact data and test card numbers.
    text = "é a@b.example.com 4111 1111 1111 1111 or 4111 1111 1111 1112, 10.0.0.256 10.0.0.7 GB82 WEST 1234 5698 7654 32 phone: 030 555-1234 code 123-45-6789"
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 30000)], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]] for r in private.find_private(df).collect()}
    assert found[1] == [("email", "a@b.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "030 555-1234")]
    assert found[2] == found[3] == found[4] == []
    assert private.mask_private(df).first()["text"].startswith("é <email> <card> or 4111")


def test_quality_rules_find_the_planted_limit(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(prose(i, 60) + ["#"] * (bad := rng.choice([0, 0, 9]))), bad > 0) for i in range(400)]
    stats = quality.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, bad boolean"))
    rules = quality.learn_rules(stats.drop("doc_id"), "bad")
    wrong = stats.where(quality.first_rule(rules).isNotNull() != F.col("bad")).count()
    assert rules and wrong == 0
    assert quality.learn_rules(stats.where("false").drop("doc_id"), "bad") == []
