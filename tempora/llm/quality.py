"""Quality rules: text statistics and a decision list learned from labelled rows.

The list is grown by sequential covering. A rule starts with all labelled rows that no earlier rule rejects and
takes, one by one, the threshold that gains most bad rows per good one; rows kept aside then cut it back to the
conditions that hold up. A rule is kept if it is nearly always right there. What comes out is an ordered list of
readable conditions, applied as one Spark expression. Spark counts rows per statistic and step; only these counts
reach the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.native import words
from tempora.llm.shared import written

REPEAT_WINDOW = 8
#: Per-text ratios that rules may use, beside ``n_words``.
FEATURES = {
    "n_words": F.col,
    "word_length": lambda _: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbols_per_word": lambda _: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "dup_line_share": lambda _: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    "repeat_share": lambda _: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "words_per_line": lambda _: F.col("n_words") / F.greatest("n_lines", F.lit(1)),
    "upper_share": lambda _: F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
    "distinct_share": lambda _: F.col("n_distinct") / F.greatest("n_words", F.lit(1)),
}


class Condition(NamedTuple):
    """``feature`` above (``over``) or at most ``value``."""

    feature: str
    over: bool
    value: float

    def column(self) -> Column:
        x = FEATURES[self.feature](self.feature)
        return x > self.value if self.over else x <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.over else '<='} {self.value:g}"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(tokens: str) -> Column:
    """Words covered by windows of eight words that the text has twice or more."""
    size = REPEAT_WINDOW
    hashes = F.transform(F.sequence(F.lit(1), F.size(tokens) - size + 1), lambda i: F.xxhash64(F.slice(tokens, i, size)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        twice = _let(placed, lambda s: F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        count = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, count, lambda c, i: F.struct((c["n"] + i + size - F.greatest(i, c["end"])).alias("n"), (i + size).alias("end")), lambda c: c["n"])

    repeated = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(tokens) > size, repeated).otherwise(0)


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, with counts of it as ``long`` columns; all zero for NULL and empty texts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words in windows of
    eight found twice or more), ``n_upper`` (capitals A-Z) and ``n_distinct`` (different words).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rest = [c for c in df.columns if c != text]
    cut = df.select(*rest, body.alias("_text"), words(text).alias("_words"), F.filter(F.split(body, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^ \t-\r]"))).alias("_lines"))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words("_words"),
        "n_upper": F.regexp_count("_text", F.lit("[A-Z]")),
        "n_distinct": F.size(F.array_distinct("_words")),
    }
    return cut.select(*rest, *[c.cast("long").alias(name) for name, c in counts.items()])


def _all(conditions: list[Condition]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column()
    return out


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """FOIL's information gain of a rule that narrows its coverage."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before))) if bad else 0.0


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest gain, from counts per statistic and interval."""
    columns = ", ".join(f"'{f}', _bin_{f}" for f in cuts)
    counts = rows.select("_bad", F.expr(f"stack({len(cuts)}, {columns}) as (feature, place)")).groupBy("feature", "place").agg(
        F.count(F.when(F.col("_bad"), 1)).alias("bad"), F.count(F.when(~F.col("_bad"), 1)).alias("good")).collect()
    best, most = None, 1e-9
    for feature, values in cuts.items():
        at = {r["place"]: (r["bad"], r["good"]) for r in counts if r["feature"] == feature}
        all_bad, all_good = (sum(x[k] for x in at.values()) for k in (0, 1))
        bad = good = 0
        for place, value in enumerate(values):
            bad, good = bad + at.get(place, (0, 0))[0], good + at.get(place, (0, 0))[1]
            for over, b, g in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                if (gain := _gain(b, g, all_bad, all_good)) > most:
                    best, most = Condition(feature, over, value), gain
    return best


def learn_rules(labelled: DataFrame, bad: str, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.97,
                least_rows: int = 10) -> list[list[Condition]]:
    """Rules that each describe bad rows, from text statistics and a boolean column; rows with a NULL label don't count.

    A rule must be right for ``precision`` of at least ``least_rows`` rows kept aside (a third, by hash).
    """
    rows = labelled.where(F.col(bad).isNotNull())
    cuts = rows.agg(*[F.percentile_approx(FEATURES[f](f).cast("double"), [k / 32 for k in range(1, 32)], 2000).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted(set(cuts[f] or ())) for f in FEATURES}
    cuts = {f: values for f, values in cuts.items() if values}
    if not cuts:
        return []
    place = lambda f: F.size(F.filter(F.array(*[F.lit(float(v)) for v in cuts[f]]), lambda v: FEATURES[f](f) > v))
    rows = written(rows.withColumns({f"_bin_{f}": place(f) for f in cuts} | {"_bad": F.col(bad), "_aside": F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == 0}), "labelled")
    rules: list[list[Condition]] = []
    for _ in range(max_rules):
        rule: list[Condition] = []
        while len(rule) < max_conditions and (more := _best_condition(rows.where(~F.col("_aside") & _all(rule)), cuts)):
            rule.append(more)
        if not rule:
            break
        ways = [rule[:k + 1] for k in range(len(rule))]
        held = rows.where("_aside").agg(*[F.count(F.when(_all(w) & (F.col("_bad") == side), 1)) for w in ways for side in (True, False)]).first()
        right = [(held[2 * k] / max(1, held[2 * k] + held[2 * k + 1]), held[2 * k], w) for k, w in enumerate(ways)]
        right = [x for x in right if x[0] >= precision and x[1] >= least_rows]
        if not right:
            break
        rules.append(max(right, key=lambda x: x[1])[2])
        rows = rows.where(~_all(rules[-1]))
    return rules


def first_rule(rules: list[list[Condition]]) -> Column:
    """The first rule that describes a row, in words; NULL where none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_all(rule), " and ".join(map(str, rule))).otherwise(out)
    return out
