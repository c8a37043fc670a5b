"""URL filter: rules for hosts and paths, and a character language model where no rule fits.

URLs that the rules allow and block train one variable-order Markov model each. The chance of a character given
up to three before it is smoothed towards that given fewer. An undecided URL is allowed if the difference of its
log-likelihoods per character lies on the accepted side of a threshold, half way between the medians of the two
training sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.native import ascii_lower

ORDER = 4
#: Weight, in characters, of what shorter contexts predict.
PRIOR = 2.0


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for NULL and where ``://`` is missing."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent domain and begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _endings(text: Column) -> Column:
    """For each character, the up to ``ORDER`` characters that end with it; the text stands between marks."""
    framed = F.concat(F.lit("\u0002"), text, F.lit("\u0003"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 2),
                       lambda i: F.substring(framed, F.greatest(F.lit(1), i - ORDER + 1), F.least(i, F.lit(ORDER))))


def log_ratios(positions: DataFrame) -> DataFrame:
    """``ratio`` of each distinct ``gram``: how much likelier its last character is among accepted URLs.

    ``positions`` has ``gram`` and ``allowed`` (NULL for URLs that train neither model). All steps are sums and
    joins on short strings.
    """
    grams = positions.groupBy("gram").agg(*[F.count(F.when(F.col("allowed") == side, 1)).alias(name) for name, side in (("good", True), ("bad", False))])
    ends = F.transform(F.sequence(F.lit(0), F.length("gram")), lambda k: F.substring("gram", F.length("gram") - k + 1, k))
    counts = grams.where("good + bad > 0").select(F.explode(ends).alias("part"), "good", "bad").groupBy("part").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    order = F.explode(F.sequence(F.lit(1), F.length("gram"))).alias("k")
    steps = grams.select("gram", order).withColumn("whole", F.expr("right(gram, k)")).withColumn("context", F.expr("left(right(gram, k), k - 1)"))
    whole = counts.select(F.col("part").alias("whole"), F.col("good").alias("g"), F.col("bad").alias("b"))
    context = counts.select(F.col("part").alias("context"), F.col("good").alias("of_g"), F.col("bad").alias("of_b"))
    steps = steps.join(whole, "whole", "left").join(context, "context", "left").na.fill(0, ["g", "b", "of_g", "of_b"])
    rows = steps.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("k", "g", "b", "of_g", "of_b"))).alias("steps"))

    def chance(n: str, of: str) -> Column:
        return F.aggregate("steps", F.lit(1 / 256), lambda p, s: (s[n] + PRIOR * p) / (s[of] + PRIOR))

    return rows.select("gram", (F.log(chance("g", "of_g")) - F.log(chance("b", "of_b"))).alias("ratio"))


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides. Other URLs are judged by the model; if the rules allow none or block none of
    the URLs, there is nothing to compare and the rest is allowed, as are NULL and malformed URLs. Equal URLs get
    equal verdicts and are scored once. All rows and other columns stay; columns of the new names are replaced.
    """
    host, path = host_and_path("_url")
    pages = pages.drop("host", "path", "rule", "score", "verdict")
    urls = pages.select(F.col(url).alias("_url")).where("_url is not null").distinct()
    urls = urls.withColumn("host", host).withColumn("path", path)
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    given = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    urls = urls.withColumn("given", given).withColumn("key", F.xxhash64("_url"))
    text = F.regexp_replace("_url", "(?s)^.*?://", "")
    positions = urls.select("_url", (F.col("given") == "allow").alias("allowed"), F.explode(_endings(text)).alias("gram"))
    scores = positions.join(log_ratios(positions), "gram").groupBy("_url").agg(F.avg("ratio").alias("score"), F.first("allowed").alias("allowed"))
    middle = scores.agg(*[F.percentile_approx(F.when(F.col("allowed") == side, F.col("score")), 0.5) for side in (True, False)]).first()
    threshold = F.lit(None if None in middle else sum(middle) / 2).cast("double")
    judged = urls.drop("key").join(scores.drop("allowed"), "_url")
    learned = F.when((F.col("score") < threshold) & (F.col("host") != ""), "block").otherwise("allow")
    judged = judged.select("_url", "host", "path", "rule", "score", F.coalesce("given", learned).alias("verdict"))
    out = pages.join(judged, F.col(url) == F.col("_url"), "left").drop("_url")
    return out.na.fill("", ["host", "path"]).na.fill("allow", ["verdict"])
