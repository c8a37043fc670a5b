"""Token ids of whole texts, with each distinct piece of text encoded once per Python worker.

Byte-level tokenizers cut texts by a pattern before they merge anything. Some borders are borders of that pattern in
any text: before a single blank between two other characters, around such a line feed, and between a letter and a
punctuation mark. NumPy cuts and hashes all texts of a batch there, so only pieces that are new cost Python time.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tempora.llm.words import Words, text_bytes, word_hashes

_BLANK = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r"\s\s|^\s|\s\Z")
_PLAIN = re.compile(r" ?\S+")
_MARKS = ".,;:!?"
_BYTES = np.arange(256)
_LETTER = np.char.isalpha(_BYTES.astype(np.uint8).view("S1")) & (_BYTES < 128)
_MARK = np.isin(_BYTES, [*_MARKS.encode()])
#: Bytes that surely start, or end, a character other than white space. Of longer characters, those up to U+07FF end one.
_STARTS = (_BYTES > 32) & (_BYTES < 127) | (_BYTES > 0xC2) & (_BYTES < 0xE0) | (_BYTES > 0xE3)
_ENDS, _LEADS = (_BYTES > 32) & (_BYTES < 127), (_BYTES > 0xC2) & (_BYTES < 0xE0)
#: These properties of a byte as bits, since translating bytes is much faster than looking each up in an array.
_KINDS = sum(x.astype(np.uint8) << k for k, x in enumerate((_ENDS, _STARTS, _LEADS, _MARK, _LETTER))).astype(np.uint8).tobytes()
#: Bytes that may belong to white space of any script.
_MAYBE_SPACE = ((_BYTES <= 32) | (_BYTES == 0xC2) | (_BYTES >= 0xE1) & (_BYTES <= 0xE3)).tobytes()
#: Pieces that one Python worker remembers at most, and the bytes of the longest.
SLOTS, LONGEST = 1 << 20, 256
#: Ids that it holds for them; beyond it, it starts afresh.
REMEMBERED = 1 << 23


def stretches(text: str) -> list[str]:
    """What lies between single blanks; these go, other white space stays."""
    return _BLANK.split(text) if _WIDE.search(text) else text.split(" ")


def load_tokenizer(definition: str, special: bool = True) -> tuple[Tokenizer, bool]:
    """The tokenizer, and whether it respects the borders above. Without ``special``, special strings are plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, told = Tokenizer.from_str(definition), json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not special
    before, added = told["pre_tokenizer"] or {}, told["added_tokens"]
    cuts = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"] and not told["normalizer"]
    return tokenizer, cuts and not any(set(t["content"]) & set(" \n" + _MARKS) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)


def borders(data: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each byte of texts laid end to end."""
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    ends, starts = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    ends[1:], starts[:-1] = kinds & 1, kinds & 2
    ends[2:] |= (kinds[:-1] & 4) > 0
    alone = ends[:-1] & starts[1:]
    found = alone & ((data == 32) | (data == 10))
    found[1:] |= (alone & (data == 10))[:-1] | (kinds[1:] & 8 > 0) & (kinds[:-1] & 16 > 0)
    return found


class Encoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Each piece has one slot by its hash, which the last new piece there takes over. So rare pieces make room one by one,
    and frequent ones are soon back.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.cuts = load_tokenizer(definition)
        self.forget()

    def forget(self) -> None:
        self.keys, self.begin, self.size = np.zeros((2, SLOTS), np.uint64), np.zeros(SLOTS, np.uint32), np.zeros(SLOTS, np.uint32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, new: list[bytes], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces and return where their ids begin, and how many they are.

        ``plain`` pieces, without white space but for a first blank, are lines of one text, which line feeds part again.
        """
        joined = b"\n".join([b"", *compress(new, plain), b""]).decode() if plain.any() else ""
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        feeds = np.flatnonzero(ids == ids[:1])
        others = [p.decode() for p in compress(new, ~plain)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)] if others else []
        size = np.zeros(len(new), np.int64)
        size[plain], size[~plain] = np.diff(feeds) - 1, [*map(len, found)]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        begin = np.zeros(len(new), np.int64)
        begin[order] = len(self.ids) + np.cumsum(size[order]) - size[order]
        self.ids = np.concatenate([self.ids, np.delete(ids, feeds), *(np.array(x, np.uint32) for x in found)])
        return begin, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's end; NULL has none."""
        if len(self.ids) > REMEMBERED:
            self.forget()
        data, bounds = text_bytes(texts)
        starts = np.zeros(len(data) + 1, bool)
        starts[:-1] = borders(data) if self.cuts and len(data) > 1 else False
        starts[bounds] = True
        start = np.flatnonzero(starts[:-1])
        pieces = Words(data, start, np.append(start[1:], len(data)), np.searchsorted(start, bounds))
        keys = np.stack([word_hashes(pieces), word_hashes(pieces._replace(data=255 - data))])
        slot = (keys[0] % SLOTS).astype(np.int64)
        begin, size = self.begin[slot].astype(np.int64), self.size[slot].astype(np.int64)
        # Only a new slot has no ids: every piece has a byte, and thereby a token.
        unknown = np.flatnonzero((self.keys[0][slot] != keys[0]) | (self.keys[1][slot] != keys[1]) | (size == 0))
        if len(unknown):
            _, place, same = np.unique(keys[0][unknown], return_index=True, return_inverse=True)
            new = unknown[place]
            if (keys[1][unknown] != keys[1][new][same]).any():
                raise ValueError("two pieces of text share a hash")
            body, end = data.tobytes(), pieces.end[new]
            found = [body[i:j] for i, j in zip(start[new].tolist(), end.tolist())]
            spaces = np.concatenate([[0], np.cumsum(np.frombuffer(body.translate(_MAYBE_SPACE), np.uint8), dtype=np.int64)])
            plain = self.cuts & (spaces[end] == spaces[start[new] + ((data[start[new]] == 32) & (end - start[new] > 1))])
            if self.cuts:
                unsure = np.flatnonzero(~plain)
                plain[unsure] = [bool(_PLAIN.fullmatch(found[i].decode())) for i in unsure.tolist()]
            first, count = self._learn(found, plain)
            begin[unknown], size[unknown] = first[same], count[same]
            # Long pieces hardly recur.
            kept = end - start[new] <= LONGEST
            at = slot[new][kept]
            # Of new pieces that share a slot, all values must come from the same one.
            at, last = np.unique(at[::-1], return_index=True)
            kept = np.flatnonzero(kept)[::-1][last]
            self.keys[:, at], self.begin[at], self.size[at] = keys[:, new[kept]], first[kept], count[kept]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
        return ids, ends[pieces.first[1:]]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per tokenizer and Python worker, so that later tasks reuse what it remembers."""
    return Encoder(definition)
