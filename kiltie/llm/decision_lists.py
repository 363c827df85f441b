"""Quality rules for texts: counted statistics and a decision list learned from labels.

The statistics come from Spark's own functions, one row per document. A decision
list is an ordered set of rules, each a conjunction of thresholds such as
`symbols > 0.4 AND repeats > 0.1`, that reject a document; the first that holds
decides. Rules are learned by sequential covering: one is grown threshold by
threshold while its precision gains, pruned on rows it was not grown on, and the
rows it covers are set aside before the next.

The learner never sees documents. At each step Spark counts, among the rows that
the rule still covers, how many good and bad ones fall between the thresholds of
each statistic. Those counts have a fixed largest size, however many labelled rows
there are. Thresholds lie close together in the tails, among values above zero
and among bad rows, where a few documents stand out. The finished list is one
Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiltie.session import saved

SPACES = " \t\n\x0b\x0c\r"
#: Where thresholds lie: at these shares of all rows, of those above zero and of bad ones.
SHARES = (0.001, 0.01, 0.05, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 0.95, 0.99, 0.999)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(runs: Column, size: int) -> Column:
    """Words inside the runs whose hash occurs twice or more; `runs` has one hash per start."""
    def again(placed: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(placed, a)["h"] == F.get(placed, b)["h"], F.lit(False))
        return F.transform(placed, lambda p, k: F.when(same(k, k - 1) | same(k, k + 1), p["i"]))
    starts = _with(F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), again)
    state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(F.array_compact(starts)), state, lambda s, i: F.struct(
        (s["words"] + i + size - F.greatest(s["end"], i)).alias("words"), (i + size).alias("end")),
        lambda s: s["words"])


def _repeated_words(words: Column, size: int) -> Column:
    """Words inside runs of `size` words that occur twice or more in the text."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) > size, _with(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) < F.size(r), _covered(r, size)).otherwise(0))).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words are separated by spaces and control characters 0x09-0x0D. NULL and
    blank texts have no words, and every count is 0 without words or symbols.
    """
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                       words.alias("words"), F.when(F.contains("text", F.lit("\n")), lines).alias("lines"))
    count = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)),
        "n_repeat_words": _repeated_words(F.col("words"), 5)}
    return rows.select("doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in count.items()])


def shares() -> dict[str, Column]:
    """What rules compare: the counts as shares, so that long and short texts compare alike."""
    words = F.greatest("n_words", F.lit(1))
    return {"words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
            "symbols": F.col("n_symbols") / words, "repeats": F.col("n_repeat_words") / words,
            "dup_lines": F.col("n_dup_lines") / words}


@dataclass(frozen=True)
class Test:
    """One threshold: the statistic is above it, or at most it."""

    name: str
    above: bool
    limit: float

    def column(self, values: dict[str, Column]) -> Column:
        return values[self.name] > self.limit if self.above else values[self.name] <= self.limit


def as_expression(rules: list[list[Test]], values: dict[str, Column]) -> Column:
    """Number of the first rule that holds, 0 if none does."""
    chain = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        chain = chain.when(reduce(lambda a, b: a & b, [t.column(values) for t in rule]), number)
    return chain.otherwise(0)


def _precision(bad: float, good: float) -> float:
    return (bad + 1) / (bad + good + 2)


def _thresholds(labelled: DataFrame, names: list[str]) -> list[list[float]]:
    found = labelled.agg(*[F.percentile_approx(value, list(SHARES), 10_000) for n in names for value in (
        F.col(n), F.when(F.col(n) > 0, F.col(n)), F.when(F.col("bad"), F.col(n)))]).first()
    return [sorted({cut for own in found[3 * k:3 * k + 3] for cut in own or []}) for k in range(len(names))]


class Learner:
    """Labelled rows with the range that each statistic falls in, and counts over them."""

    def __init__(self, labelled: DataFrame, names: list[str]):
        self.names, self.cuts = names, _thresholds(labelled, names)
        below = lambda name: lambda cut: F.col(name) > cut
        ranges = [F.size(F.filter(F.lit([float(c) for c in cuts]), below(n))) if cuts else F.lit(0)
                  for n, cuts in zip(names, self.cuts)]
        self.rows = saved(labelled.select(
            "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("aside"), *names, F.array(*ranges).alias("ranges")), "labelled")

    def covered(self, rules: list[list[Test]]) -> list[tuple[int, int, int, int]]:
        """Bad and good rows that each rule covers: to grow on, and set aside."""
        inside = [reduce(lambda a, b: a & b, [t.column({n: F.col(n) for n in self.names}) for t in rule], F.lit(True)) for rule in rules]
        counts = self.rows.agg(*[F.count_if(held & (F.col("aside") == aside) & (F.col("bad") == bad))
                                 for held in inside for aside in (False, True) for bad in (True, False)]).first()
        return [tuple(counts[4 * k:4 * k + 4]) for k in range(len(rules))]

    def best_test(self, rule: list[Test]) -> Test | None:
        """The threshold that gains most precision on the rows that `rule` covers, by one count over all of them."""
        held = reduce(lambda a, b: a & b, [t.column({n: F.col(n) for n in self.names}) for t in rule], ~F.col("aside"))
        counts = self.rows.where(held).select("bad", F.posexplode("ranges").alias("statistic", "range")).groupBy(
            "statistic", "range").agg(F.count_if("bad"), F.count_if(~F.col("bad"))).collect()
        table = [np.zeros((len(cuts) + 1, 2)) for cuts in self.cuts]
        for statistic, place, *own in counts:
            table[statistic][place] = own
        best, gain = None, 1e-9
        for name, cuts, found in zip(self.names, self.cuts, table):
            bad, good = found.sum(axis=0)
            now = np.log(_precision(bad, good))
            for k, (below_bad, below_good) in enumerate(np.cumsum(found, axis=0)[:-1]):
                for above, own in ((True, (bad - below_bad, good - below_good)), (False, (below_bad, below_good))):
                    more = own[0] * (np.log(_precision(*own)) - now)
                    if more > gain:
                        best, gain = Test(name, above, float(cuts[k])), more
        return best


def learn_rules(labelled: DataFrame, values: dict[str, Column], precision: float = 0.95,
                least: float = 0.002, most: int = 12) -> list[list[Test]]:
    """Ordered rules that cover rows with `bad` true and few others.

    `labelled` has doc_id, a boolean column bad and what `values` is made of; rows
    with NULL labels are ignored. A rule must keep `precision` on all rows it covers,
    give or take two, and cover the share `least` of all bad rows. Without rows of
    both kinds there are no rules.
    """
    names = list(values)
    learner = Learner(labelled.where("bad is not null").select("doc_id", "bad", *[c.alias(n) for n, c in values.items()]), names)
    grown, good, aside, good_aside = learner.covered([[]])[0]
    total, rules = grown + aside, []
    while total and good + good_aside and len(rules) < most:
        rule: list[Test] = []
        while len(rule) < len(names) and (test := learner.best_test(rule)):
            rule.append(test)
        while len(rule) > 1:
            shorter = [[t for t in rule if t is not gone] for gone in rule]
            own, *others = [_precision(*c[2:]) for c in learner.covered([rule, *shorter])]
            if max(others) < own:
                break
            rule = shorter[others.index(max(others))]
        if not rule:
            break
        counts = learner.covered([rule])[0]
        bad, clean = counts[0] + counts[2], counts[1] + counts[3]
        if bad < max(3, least * total) or _precision(bad, clean) < precision - 2 / bad:
            break
        rules.append(rule)
        learner.rows = learner.rows.where(as_expression([rule], {n: F.col(n) for n in names}) == 0)
    return rules


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics of each document and whether to keep it.

    base_failed marks texts of fewer than 10 words or with over a fifth of their
    words in repeated runs. The others are kept unless a rule learned from
    `labels` (doc_id, quality 0 or 1) rejects them; rule is its number, 0 for none.
    """
    counts = text_statistics(documents)
    known = labels.select("doc_id", (F.col("quality") == 0).alias("bad"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = saved(counts.withColumn("base_failed", failed), "statistics")
    rules = learn_rules(counts.where("not base_failed").join(known, "doc_id"), shares())
    return counts.withColumn("rule", as_expression(rules, shares())).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
