"""The filter audit against a brute-force run of every order, for files that arrive in batches."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from tempora.llm import audit
from tempora.session import fresh_path

LONG = " ".join(f"w{i}" for i in range(220))


def brute(rows, labels):
    first, counts, shares = {}, Counter(), Counter()
    key = lambda i: 2**63 if i is None else i
    for i, text, _, _ in rows:
        first[text or ""] = min(first.get(text or "", 2**64), key(i))
    for i, text, part, _ in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), first[text] < key(i)]
        known = [r for r in labels if r[0] == i and i is not None]
        failed = frozenset(f for f, x in zip("ABCDE", fails) if x)
        for order in map("".join, permutations("ABCDE")):
            hit = next((f for f in order if f in failed), None)
            for step, f in enumerate(order, 1):
                before = hit is not None and order.index(hit) < step - 1
                cell = part or "", order, step
                counts[cell, "kept"] += hit is None or order.index(hit) >= step
                counts[cell, "removed"] += hit == f
                counts[cell, "redundant"] += before and f in failed
                counts[cell, "unique_fails"] += failed == {f}
                counts[cell, "good_lost"] += hit == f and any(r[1] == 1 for r in known)
                counts[cell, "toxic_lost"] += hit == f and any(r[2] == 1 for r in known)
                shares[part or "", f] += hit == f
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {cell: (*(counts[cell, n] for n in names), shares[cell[0], cell[1][cell[2] - 1]]) for cell in {c for c, n in counts if n == "kept"}}


def test_smaller_ids_that_arrive_later_take_back_what_was_counted(spark):
    labels = [(1, 1, 0), (4, 0, 1), (4, 1, None), (9, None, 1), (None, 1, 1)]
    batches = [
        [(9, LONG, "en", "c"), (7, LONG, "de", "c"), (None, None, None, "c"), (12, "A B #", "en", "c")],
        [(4, LONG, "en", "c"), (4, LONG, "en", "c"), (4, LONG, None, "c"), (5, "", "de", "c"), (None, "", "de", "c"), (13, "A B #", "en", "c")],
        [(1, LONG, "en", "c"), (2, "a " * 300, "", "c"), (3, LONG.upper(), "en", "c"), (4, LONG, "de", "c"), (11, "A B #", "fr", "c")],
    ]
    folder, store, checkpoint = (fresh_path(spark, x) for x in ("arriving", "audit", "audit-checkpoint"))
    told = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    arrived = []
    for k, batch in enumerate(batches):
        arrived += batch
        spark.createDataFrame(batch, "doc_id long, text string, lang string, key string").coalesce(1).write.mode("append").parquet(folder)
        if k != 1:
            # The last call finds two batches; the stream takes one file at a time.
            got = audit.audit_filters(spark, folder, told, store, checkpoint, files_per_batch=1).collect()
            assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == brute(arrived, labels)


def test_no_documents_no_report(spark):
    folder = fresh_path(spark, "empty")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(folder)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.audit_filters(spark, folder, labels, fresh_path(spark, "a"), fresh_path(spark, "c")).count() == 0
