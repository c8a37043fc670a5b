"""Packed token ids and aligned tokens against the tokenizers themselves, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tempora.llm import alignment, encoding, idfiles
from tempora.session import fresh_path

SCHEMA = "doc_id long, text string, ids string, key string, place string"


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def rows():
    """Invented texts with odd white space, special strings, rare characters, copies and NULLs; other columns clash in name."""
    rng, parts = random.Random(4), ["a", " ", "  ", "\n", " \n", "\t", "é", "中", " the", " tion", "});", "\x00", "<|endoftext|>", "'s", "12", " ", "<s>", " ", "👍", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(400)] + ["is ▁ lost", None, "", " ", "the tea " * 30000, "x" * 20000] + ["the same text"] * 40
    return [(i if i != 7 else None, t, "c", "c", "c") for i, t in enumerate(texts)] + [(3, "again", "c", "c", "c"), (3, "again", "c", "c", "c")]


def test_packed_ids_come_back():
    rng = np.random.default_rng(1)
    for size in (0, 1, 59, 4096, 4097, 1_100_000):
        ids = np.minimum(rng.zipf(1.2, size), 60000).astype(np.uint64)
        ids[::997] = 2**61 + np.arange(len(ids[::997]), dtype=np.uint64)
        ids[100:400] = 0
        words, blocks, escaped = idfiles.pack(ids)
        assert (idfiles.unpack(words, escaped) == ids).all() and len(blocks) == -(-size // idfiles.BLOCK)
    k = 200
    part = idfiles.unpack(words[int(blocks[k]):int(blocks[k + 2])], escaped)
    assert (part == ids[k * idfiles.BLOCK:(k + 2) * idfiles.BLOCK]).all() and 8 * len(words) < 3 * len(ids)


def test_id_files_hold_what_the_tokenizer_gives(spark, rows, definition, monkeypatch):
    path, tokenizer = fresh_path(spark, "ids"), Tokenizer.from_str(definition)
    docs = spark.createDataFrame(rows, SCHEMA)
    idfiles.write_ids(docs.repartition(5), definition, path)
    got = sorted((r["start"], r["doc_id"], r["n_tokens"], bytes(r["ids"])) for r in idfiles.read_ids(spark, path).collect())
    encoded = {t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for t in {r[1] for r in rows}}
    assert Counter((i, ids) for _, i, _, ids in got) == Counter((r[0], encoded[r[1]]) for r in rows)
    assert [x[1] for x in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [x[0] for x in got] == [0, *np.cumsum([x[2] for x in got])[:-1]] and all(4 * x[2] == len(x[3]) for x in got)
    idfiles.write_ids(docs.where("false"), definition, fresh_path(spark, "no-ids"))


def test_pieces_that_share_a_slot_keep_their_own_ids(definition, monkeypatch):
    """With few slots, new pieces displace others; each is still encoded right, and only pieces that left are encoded again."""
    texts = [" ".join(f"na{i}me été, {'x' * (i % 400)}\u3000{i}" for i in range(k, k + 90)) for k in range(0, 900, 45)]
    expected = [i for t in texts for i in Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids]
    for slots in (1, 16, encoding.SLOTS):
        monkeypatch.setattr(encoding, "SLOTS", slots)
        own = encoding.Encoder(definition)
        assert [i for t in texts for i in own.encode(pa.array([t]))[0].tolist()] == expected


def test_recurring_pieces_are_encoded_once(definition, monkeypatch):
    """However many other pieces come between: half a million made-up words don't make the encoder forget the first ones."""
    own = encoding.Encoder(definition)
    first = pa.array([" ".join(f"w{chr(97 + i % 26)}{i}" for i in range(2000))])
    ids = own.encode(first)[0]
    own.encode(pa.array([" ".join(f"{i}q" for i in range(450_000))]))
    learned = []
    monkeypatch.setattr(own, "_learn", lambda *new, learn=own._learn: learned.extend(new[0]) or learn(*new))
    assert (own.encode(first)[0] == ids).all() and len(learned) < 1000


def test_full_files_end_with_a_document():
    ids = np.concatenate([np.arange(n) for n in (5000, 1, 9000)])
    file = idfiles.IdFile(idfiles.IdFile.content((2, 1), [7, None, -3], ids, np.array([5000, 5001, 14001])) + b"\n")
    assert file.order == (2, 1) and file.doc_ids.to_pylist() == [7, None, -3] and file.ends.tolist() == [5000, 5001, 14001]
    assert file.ids(5001, 14001).tolist() == list(range(9000)) and file.ids(4990, 5001).tolist() == [*range(4990, 5000), 0]


def brute_alignment(texts, definition, model):
    """Per text: token ids of both sides with their ends in bytes, found without cutting the text."""
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        x, y = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_x, bytes_y = ([bytes(alphabet.get(c, 0) for c in a.id_to_token(i)) for i in x], [piece(i) for i in y])
        if not text or b"".join(bytes_x) != (" " + text).encode() or b"".join(bytes_y) != (" " + text).encode():
            x = y = bytes_x = bytes_y = []
        yield x, y, np.cumsum([0, *map(len, bytes_x)]).tolist(), np.cumsum([0, *map(len, bytes_y)]).tolist()


def test_aligned_tokens_match_brute_force(spark, rows, definition, model):
    rows = [r for r in rows if len(r[1] or "") < 5000]
    found, held = [], Counter()
    for x, y, ends_x, ends_y in brute_alignment([r[1] for r in rows], definition, model):
        links = [(x[i], y[j]) for i in range(len(x)) for j in range(len(y)) if ends_x[i] < ends_y[j + 1] and ends_y[j] < ends_x[i + 1]]
        groups, begin = [], 0
        for end in sorted(set(ends_x) & set(ends_y) - {0}):
            inside = lambda ids, ends: ",".join(str(t) for t, e in zip(ids, ends[1:]) if begin < e <= end)
            groups.append(f"{inside(x, ends_x)}|{inside(y, ends_y)}")
            begin = end
        found.append((len(x), len(y), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
        held.update(set(links))
    best = {a: max(n for (c, _), n in held.items() if c == a) for a in {a for a, _ in held}}
    want = Counter((r[0], a, b, g, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), sha)
                   for r, (a, b, g, links, sha) in zip(rows, found))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, alignment.align_tokens(docs.repartition(4), definition, model).collect())) == want
    assert alignment.align_tokens(docs.where("false"), definition, model).count() == 0


def test_long_texts_align(definition, model):
    found = alignment.Aligner(definition, model)
    texts = ["the tea " * 30000, "x" * 20000]
    row = found.block(alignment.pa.array([b"a", b"b"]), texts, np.array([1, 1]))
    for got, (x, y, *_) in zip(row["texts"].to_pylist(), brute_alignment(texts, definition, model)):
        assert (got["n_a"], got["n_b"]) == (len(x), len(y)) and got["n_links"] >= max(len(x), len(y))
