"""Language of each word, and of each text, by a linear-chain conditional random field.

Words are observed through their UTF-8 bytes: runs of two to four bytes (those at a border are the word's
affixes) and a lexicon of words seen in training. Learned transitions make neighbouring words agree unless the
evidence changes, so a quotation in another language keeps its own label. Training splices stretches of texts
in different languages into one sequence and follows the gradient of the sequences' likelihood; labels of new
words are the marginals of the forward-backward algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.words import Words, cut, slices, word_hashes

#: Longest chain; longer texts are several chains.
CHAIN = 64
_ORDERS, _BUCKETS = (2, 3, 4), 1 << 16


@dataclass
class LanguageModel:
    """Weights of byte runs by order, of lexicon words (their hashes sorted) and of label changes."""

    labels: list[str]
    runs: np.ndarray
    lexicon: np.ndarray
    entries: np.ndarray
    changes: np.ndarray


def _observed(w: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets [order, byte] of the chosen words set between blanks, and where each word begins."""
    length = w.end[which] - w.start[which] + 2
    begin = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(begin, length)
    source = np.repeat(w.start[which], length) + place - 1
    inner = (place > 0) & (place < np.repeat(length, length) - 1)
    stream = np.where(inner, w.data[np.clip(source, 0, len(w.data) - 1)], 32).astype(np.uint32)
    left = np.repeat(length, length) - place
    found, code = [], stream.copy()
    for n in range(1, max(_ORDERS)):
        code = code * np.uint32(0x01000193) + np.append(stream[n:], np.zeros(min(n, len(stream)), np.uint32))
        if n + 1 in _ORDERS:
            bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
            found.append(np.where(left > n, bucket, _BUCKETS))  # the last bucket is that of no run, without weight
    return np.array(found), begin


def _entry(lexicon: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each word's place in the lexicon; its length for words outside, whose weight stays zero."""
    if not len(lexicon):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    return np.where(lexicon[at] == hashes, at, len(lexicon))


def _scores(model: LanguageModel, buckets: np.ndarray, begin: np.ndarray, entry: np.ndarray) -> np.ndarray:
    total = sum(model.runs[k][buckets[k]] for k in range(len(_ORDERS)))
    return np.add.reduceat(total, begin, axis=0) + model.entries[entry]


def forward_backward(scores: np.ndarray, real: np.ndarray, changes: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Label marginals [time, chain, label] and, if asked to ``count``, the expected label changes.

    ``real`` marks words; padding follows them.
    """
    steps, chains, labels = scores.shape
    seen = np.exp(scores - scores.max(axis=2, keepdims=True))
    change = np.exp(changes - changes.max())
    ahead, back = np.empty_like(seen), np.ones_like(seen)
    ahead[0] = seen[0] / seen[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        x = (ahead[t - 1] @ change) * seen[t]
        ahead[t] = x / x.sum(axis=1, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(steps - 1, 0, -1):
        x = seen[t] * back[t]
        y = x @ change.T
        norm = (ahead[t - 1] * y).sum(axis=1, keepdims=True)
        back[t - 1] = np.where(real[t][:, None], y / norm, 1)
        if count:
            expected += (ahead[t - 1] / norm * real[t][:, None]).T @ x * change
    marginal = ahead * back
    return marginal / marginal.sum(axis=2, keepdims=True), expected


def fit(texts: list[str], labels: list[str], steps: int = 40, seed: int = 7) -> LanguageModel:
    """Train on labelled texts; each text's words carry its label."""
    names = sorted(set(labels))
    rng = np.random.default_rng(seed)
    w = cut(pc.utf8_lower(pa.array(texts, pa.string())))
    hashes = word_hashes(w)
    unique, first, word, seen = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    lexicon = unique[seen > 2]
    size = len(names)
    model = LanguageModel(names, np.zeros((len(_ORDERS), _BUCKETS + 1, size), np.float32), lexicon,
                          np.zeros((len(lexicon) + 1, size), np.float32), np.zeros((size, size), np.float32))
    if size < 2 or not len(hashes):
        return model
    gold = np.array([names.index(x) for x in labels])[w.text_of()]
    # Stretches of 1 to 40 neighbouring words in random order: most chains then hold several languages.
    cuts = np.unique(np.concatenate([w.first[:-1], np.cumsum(rng.integers(1, 40, len(hashes) // 10 + 1))]))
    cuts = cuts[cuts < len(hashes)]
    parts = np.split(np.arange(len(hashes)), cuts[cuts > 0])
    order = np.concatenate([parts[i] for i in rng.permutation(len(parts))])
    order = np.concatenate([order, order[:-len(order) % CHAIN]]) if len(order) >= CHAIN else np.resize(order, CHAIN)
    chains = order.reshape(-1, CHAIN).T
    buckets, begin = _observed(w, first)
    owner = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, buckets.shape[1])))
    entry = _entry(lexicon, unique)
    weights = [model.runs, model.entries, model.changes]
    squares = [np.full(x.shape, 1e-3, np.float32) for x in weights]
    for _ in range(steps):
        some = chains[:, rng.permutation(chains.shape[1])[:512]]
        real = np.ones(some.shape, bool)
        marginal, expected = forward_backward(_scores(model, buckets, begin, entry)[word[some]], real, model.changes, count=True)
        wanted = np.eye(size)[gold[some]]
        miss = (wanted - marginal).reshape(-1, size)
        by_word = np.stack([np.bincount(word[some].ravel(), miss[:, k], len(unique)) for k in range(size)], axis=1)
        runs = np.stack([np.stack([np.bincount(b, by_word[owner, k], _BUCKETS + 1) for k in range(size)], axis=1) for b in buckets])
        runs[:, _BUCKETS] = 0
        entries = np.stack([np.bincount(entry, by_word[:, k], len(lexicon) + 1) for k in range(size)], axis=1)
        entries[-1] = 0
        seen_changes = np.zeros((size, size))
        np.add.at(seen_changes, (gold[some[:-1]].ravel(), gold[some[1:]].ravel()), 1)
        for x, square, slope in zip(weights, squares, (runs, entries, seen_changes - expected)):
            slope = slope / some.shape[1]
            square += slope**2
            x += (0.3 * slope / np.sqrt(square)).astype(np.float32)
    return model


def labelled_sample(labelled: DataFrame, text: str, label: str, rows_per_label: int) -> list[tuple[str, str]]:
    """About ``rows_per_label`` rows of each label, picked by a hash of the row, so reruns agree."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(*labelled.columns).alias("draw"))
    rows = rows.where("text is not null and label is not null")
    counts = rows.groupBy("label").count().collect()
    one_in = F.coalesce(*[F.when(F.col("label") == r["label"], F.lit(max(1, r["count"] // rows_per_label))) for r in counts], F.lit(1))
    picked = rows.where(F.pmod("draw", one_in) == 0).orderBy("draw").limit(2 * rows_per_label * len(counts)) if counts else rows
    return [(r["text"], r["label"]) for r in picked.collect()]


def train(labelled: DataFrame, text: str = "text", label: str = "lang", rows_per_label: int = 150) -> LanguageModel:
    """A model fitted on a sample of ``rows_per_label`` labelled rows per language, which bounds the driver's work."""
    sample = labelled_sample(labelled, text, label, rows_per_label)
    return fit([t for t, _ in sample], [x for _, x in sample])


def shares(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Per text, the mean marginal of each label over the words that have letters; zeros without such words."""
    w = cut(pc.utf8_lower(texts.fill_null("")))
    total = np.zeros((len(texts), len(model.labels)))
    if not len(w.start) or not model.labels:
        return total
    unique, first, word = np.unique(word_hashes(w), return_index=True, return_inverse=True)
    buckets, begin = _observed(w, first)
    letters = np.add.reduceat((w.data >= 128) | ((w.data | 32) >= 97) & ((w.data | 32) <= 122), np.stack([w.start, w.end], 1).ravel()[:-1])[::2] > 0
    text = w.text_of()
    place = np.arange(len(text)) - w.first[text]
    time = place % CHAIN
    chain = np.cumsum(time == 0) - 1
    scores = np.zeros((min(CHAIN, int(place.max()) + 1), chain[-1] + 1, len(model.labels)), np.float32)
    real = np.zeros(scores.shape[:2], bool)
    scores[time, chain] = _scores(model, buckets, begin, _entry(model.lexicon, unique))[word]
    real[time, chain] = True
    marginal = forward_backward(scores, real, model.changes)[0][time, chain] * letters[:, None]
    for k in range(len(model.labels)):
        total[:, k] = np.bincount(text, marginal[:, k], len(texts))
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def identify(df: DataFrame, model: LanguageModel, text: str = "text", out: str = "lang_pred") -> DataFrame:
    """``df`` with the text's most probable language and its ``score``, the share of the text in that language.

    ``und`` with score 0 where the text is NULL or has no letter, and everywhere if nothing was learned. All
    rows and columns of ``df`` stay; existing columns of the two names are replaced.
    """
    rows = df.drop(out, "score")
    names = rows.columns

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body = batch.column(names.index(text)).cast(pa.string())
            letters = pc.fill_null(pc.match_substring_regex(body, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            share = np.concatenate([np.zeros((0, len(model.labels))), *(shares(model, body[a:b]) for a, b in slices(body))])
            best = share.argmax(axis=1) if model.labels else np.zeros(len(body), int)
            known = letters & (share.sum(axis=1) > 0)
            labels = np.where(known, np.array([*model.labels, ""], object)[best], "und")
            score = np.where(known, share.max(axis=1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels, pa.string()), pa.array(score)], [*names, out, "score"])

    schema = rows.limit(0).withColumns({out: F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(labelled, schema)
