"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

E-mail and IP addresses, payment cards (Luhn) and international phone numbers stand on their own. Account numbers
(IBAN) need a valid mod-97 checksum. National phone and identity numbers look like many other numbers; they count
only if a word such as "phone" or "passport" stands shortly before them.

The patterns start where a run of their characters starts, or where the last match ended, and never step back
inside one. They find what the plain forms would, in time linear in the text, and without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.native import bound, running

_SPAN = "array<struct<start:int,end:int>>"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?+[A-Z0-9]{4}){2,7}+(?:\x20?+[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+().-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![0-9-])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A text without a match of this has none of the kind's pattern.
_NEEDS = {"email": "@", "phone": r"\+[0-9]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "iban": r"[A-Z]{2}[0-9]{2}",
          "local_phone": r"[0-9]{3}", "national_id": r"[0-9]-[0-9]"}
BASE = ("email", "ip", "card", "phone")
#: Score of a pattern that passes its check, before context.
_SCORES = {"email": 0.9, "ip": 0.8, "card": 0.9, "phone": 0.8, "iban": 0.9, "local_phone": 0.3, "national_id": 0.3}
_CONTEXT = {
    "local_phone": "phone|mobile|telephone|fax|telefon|telefono|teléfono|téléphone",
    "national_id": "ssn|social security|passport|identity number|ausweis|pasaporte|passeport",
}
#: Characters before a span in which a context word counts, what it adds, and the score from which a span is reported.
NEARBY, CONTEXT_ADDS, ACCEPTED = 40, 0.5, 0.6


def _spans(text: Column, kind: str) -> Column:
    """Matches that pass the kind's check, with their places in code points, from the lengths of matches and of what lies between."""
    pairs = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("match"))
    pairs = F.transform(pairs, lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["match"]), F.lit(0)).alias("size"),
                                                  (p["match"].isNotNull() & _valid(kind, p["match"])).alias("valid")))

    def placed(pairs: Column) -> Column:
        before = running(F.transform(pairs, lambda p: p["gap"] + p["size"]), lambda x, y: x + y)
        rows = F.filter(F.arrays_zip(pairs.alias("pair"), before.alias("before")), lambda r: r["pair"]["valid"])
        start = lambda r: r["before"] + r["pair"]["gap"]
        return F.transform(rows, lambda r: F.struct(start(r).alias("start"), (start(r) + r["pair"]["size"]).alias("end")))

    return F.when(F.regexp_like(text, F.lit(_NEEDS[kind])), bound(pairs, placed)).otherwise(F.array().cast(_SPAN))


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * (2 - i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod_97(account: Column) -> Column:
    """The check of ISO 13616: country and check digits go last, letters count from 10, the number leaves 1."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        value = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda s, c: F.when(c == "", s).otherwise(add(s, c))) == 1


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.concat(F.lit("0"), F.substring(part(p), 1, 3)).cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        account = F.replace(match, F.lit(" "), F.lit(""))
        return F.length(account).between(15, 34) & _mod_97(account)
    return F.lit(True)


def find_private(df: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """``df`` with an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``score``.

    Spans come by kind in the order of ``PATTERNS``, then by start. Within a kind they don't overlap; kinds may. A
    match that fails its check is dropped whole. NULL and empty texts have none. All rows and columns stay.
    """
    body = F.coalesce(text, F.lit(""))

    def confirmed(kind: str) -> Column:
        def scored(s: Column) -> Column:
            score = F.lit(_SCORES[kind])
            if kind in _CONTEXT:
                before = F.substring(body, F.greatest(s["start"] - NEARBY, F.lit(0)) + 1, F.least(s["start"], F.lit(NEARBY)))
                score = score + F.when(F.regexp_like(before, F.lit(rf"(?iu)\b({_CONTEXT[kind]})\b")), CONTEXT_ADDS).otherwise(0.0)
            return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score.alias("score"))

        return F.filter(F.transform(_spans(body, kind), scored), lambda s: s["score"] >= ACCEPTED)

    return df.withColumn(out, F.concat(*map(confirmed, PATTERNS)))


def span_list(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_private(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with each stretch of personal data in the text replaced by the kind found first in it, as in ``<email>``."""
    found = find_private(df, text, "_spans")

    def part(blocks: Column, start: Column, size: Column) -> Column:
        """Characters of a text that is cut into blocks: finding a place in a long text would mean going through it."""
        first = F.floor(start / 1000).cast("int")
        near = F.slice(blocks, first + 1, F.floor((start + size) / 1000).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start % 1000 + 1, size)

    def replaced(ordered: Column) -> Column:
        return bound(F.regexp_extract_all(text, F.lit("(?s).{1,1000}"), F.lit(0)), lambda blocks: joined(ordered, blocks))

    def joined(ordered: Column, blocks: Column) -> Column:
        # What lies between one span's end and the next one's start stays; spans inside others put nothing in.
        after = running(F.transform(ordered, lambda s: s["end"]), F.greatest)
        pieces = F.transform(F.arrays_zip(ordered.alias("span"), after.alias("after")), lambda r: F.when(r["span"]["start"] >= r["after"], F.concat(
            part(blocks, r["after"], r["span"]["start"] - r["after"]), F.lit("<"), r["span"]["kind"], F.lit(">"))).otherwise(""))
        return F.concat(F.array_join(pieces, ""), F.substring(F.col(text), F.array_max(F.transform(ordered, lambda s: s["end"])) + 1, F.length(text)))

    masked = bound(F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))), replaced)
    return found.withColumn(text, F.when(F.size("_spans") > 0, masked).otherwise(F.col(text))).drop("_spans")
