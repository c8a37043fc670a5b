"""Exact removal of word sequences that occur more than once in a corpus.

Every run of ``window`` words is looked up without sending each run on its own. Each window has a minimiser,
the smallest hash among its word 8-grams; equal windows have equal minimisers. Neighbouring windows with the same
minimiser form a super-k-mer, which travels as one string to the minimiser's bucket. There the windows are
sorted and counted.

* Equal texts are one text with a count, so a page copied a million times is read once.
* Minimisers are counted first. One that occurs once in the corpus holds no repeated window, and its
  super-k-mers stay where they are; unique text is never sent to a bucket.
* Equal super-k-mers are summed before they travel.
* A minimiser with very many different surroundings, such as a common line, would fill its bucket. Its windows
  travel one by one, to buckets of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.shared import text_key, written
from tempora.llm.words import cut, run_hashes, slices, word_hashes

GRAM = 8
#: Occurrences of a minimiser from which its windows travel one by one.
CROWDED = 2000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def minimisers(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Super-k-mers of the texts: text number, minimiser, how often it occurs in them, first window and number of windows.

    In periodic text one super-k-mer holds equal windows; its minimiser then occurs in it more than once.
    """
    w = cut(texts)
    count = len(w.start) - window + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 5
    grams, width = run_hashes(word_hashes(w), GRAM).view(np.int64), window - GRAM + 1
    least = _least(grams, width)
    text = w.text_of()
    whole = text[window - 1:] == text[:count]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:count] != text[:count - 1])
    at = np.flatnonzero(new & whole)
    ends = np.minimum(np.append(np.flatnonzero(new), count)[np.searchsorted(np.flatnonzero(new), at) + 1],
                      w.first[text[at] + 1] - window + 1)
    if not len(at):
        return (np.zeros(0, np.int64),) * 5
    length = ends - at + width - 1
    begin = np.cumsum(length) - length
    same = grams[np.arange(length.sum()) + np.repeat(at - begin, length)] == np.repeat(least[at], length)
    return text[at], least[at], np.add.reduceat(same, begin, dtype=np.int64), at - w.first[text[at]], ends - at


def _found(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                text, least, times, at, count = minimisers(batch.column(1)[a:b], window)
                times = times * batch.column(2)[a:b].to_numpy()[text]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b].take(pa.array(text)), pa.array(least), pa.array(times), pa.array(at.astype(np.int32)),
                                                  pa.array(count.astype(np.int32))], ["key", "least", "times", "at", "n"])
    return run


def _packed(window: int):
    """Super-k-mers as strings, cut into single windows where their minimiser is crowded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part, rows = batch.slice(start, 500), []
                for key, body, copies, runs in zip(*(c.to_pylist() for c in part.columns)):
                    words = body.encode().split()
                    for r in runs:
                        step = 1 if r["total"] > CROWDED else r["n"]
                        for at in range(r["at"], r["at"] + r["n"], step):
                            piece = b" ".join(words[at:at + step + window - 1])
                            mark = hashlib.blake2b(piece, digest_size=16).digest()
                            bucket = int.from_bytes(mark[:8], "little", signed=True) if r["total"] > CROWDED else r["least"]
                            rows.append((key, copies, bucket, at, mark, piece))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, [
                    pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()])], ["key", "copies", "bucket", "at", "mark", "piece"])
    return run


def _counted(window: int):
    """Per bucket, sort all windows and report for each piece those found more than once."""
    def repeated(pieces: list[tuple[bytes, bytes, int]]) -> Iterator[tuple[bytes, list[int]]]:
        windows = []
        for k, (_, piece, copies) in enumerate(pieces):
            ends = [i for i, c in enumerate(piece) if c == 32] if len(pieces) > 1 or copies < 2 else []
            starts, ends = [0, *(e + 1 for e in ends)], [*ends, len(piece)]
            windows += [(piece[starts[i]:ends[i + window - 1]], k, i) for i in range(len(starts) - window + 1)]
        hits = [[] for _ in pieces]
        windows.sort()
        for i, (text, k, at) in enumerate(windows):
            if pieces[k][2] > 1 or i and windows[i - 1][0] == text or i + 1 < len(windows) and windows[i + 1][0] == text:
                hits[k].append(at)
        for (mark, piece, copies), found in zip(pieces, hits):
            if copies > 1:
                found = range(piece.count(b" ") + 2 - window)
            if found:
                yield mark, sorted(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.list_(pa.int32()))], ["mark", "hits"])

        held, bucket, out = [], None, []
        for batch in batches:
            for b, mark, piece, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if b != bucket:
                    out += repeated(held)
                    held, bucket = [], b
                    if len(out) > 5000:
                        yield table(out)
                        out = []
                held.append((mark, piece, copies))
        yield table([*out, *repeated(held)])
    return run


def _kept(window: int):
    """Word counts and the hash of what is left, without the words of repeated windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body, copies, hits in zip(*(batch.column(k) for k in range(4))):
                words = body.as_py().encode().split()
                gone = np.zeros(len(words) + 1, np.int32)
                starts = np.arange(len(words) - window + 1) if copies.as_py() > 1 else np.array(hits.as_py() or [], np.int64)
                if len(starts):
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + window, -1)
                    words_left = [x for x, g in zip(words, np.cumsum(gone[:-1]).tolist()) if not g]
                else:
                    words_left = words
                left = b" ".join(words_left)
                rows.append((key.as_py(), len(words), len(words) - len(words_left), left.decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, [pa.binary(), pa.int64(), pa.int64(), pa.string()])],
                                             ["key", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Per distinct text: its key, word count, number of removed words and the words left, joined by one blank.

    A word goes if a run of ``window`` words around it occurs anywhere else in the corpus, the same document
    included. Words are runs of anything but ASCII white space and compare exactly. Join ``docs`` to the result on
    ``shared.text_key``. Rows with equal texts repeat each other; texts shorter than the window stay whole;
    NULL counts as an empty text; other columns are ignored.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    texts = docs.select(text_key(text).alias("key"), F.coalesce(text, F.lit("")).alias("body")).groupBy("key").agg(
        F.first("body").alias("body"), F.count("*").alias("copies"))
    runs = texts.mapInArrow(_found(window), "key binary, least bigint, times bigint, at int, n int")
    totals = runs.groupBy("least").agg(F.sum("times").alias("total")).where("total > 1")
    shared = runs.join(totals, "least").groupBy("key").agg(F.collect_list(F.struct("least", "at", "n", "total")).alias("runs"))
    pieces = written(texts.join(shared, "key").select("key", "body", "copies", "runs").mapInArrow(
        _packed(window), "key binary, copies bigint, bucket bigint, at int, mark binary, piece binary"), "pieces")
    distinct = pieces.groupBy("bucket", "mark").agg(F.first("piece").alias("piece"), F.sum("copies").alias("copies"))
    sorted_buckets = distinct.select("bucket", "mark", "piece", "copies").repartition("bucket").sortWithinPartitions("bucket")
    hits = sorted_buckets.mapInArrow(_counted(window), "mark binary, hits array<int>")
    by_text = pieces.select("key", "at", "mark").join(hits, "mark").select("key", F.transform("hits", lambda h: h + F.col("at")).alias("hits"))
    by_text = by_text.groupBy("key").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    return texts.join(by_text, "key", "left").select("key", "body", "copies", "hits").mapInArrow(
        _kept(window), "key binary, n_words bigint, n_removed bigint, kept_text string")
