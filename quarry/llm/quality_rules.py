"""Quality rules learned as an ordered list of threshold conditions.

Texts are reduced to a few statistics.  Sequential covering then learns which
combinations of thresholds mark bad texts: a rule grows condition by condition
on one half of the labelled texts, is pruned on the other, and the texts that it
covers are set aside before the next rule.  The list becomes one ordered Spark
conditional expression, so both the statistics and the verdicts run in the JVM.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import BLANKS
from quarry.session import LineageCutter

#: What the rules look at: shares per word, so that long and short texts compare.
FEATURES = [
    "n_symbols / n_words",
    "n_repeat_words / n_words",
    "n_dup_lines / n_words",
    "word_chars / n_words",
    "n_upper / word_chars",
    "n_exclamations / n_words",
]
#: Candidate thresholds are these quantiles of the labelled texts.
QUANTILES = [0.02, 0.5, 0.8, 0.9, 0.95, 0.98]


def statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` and the counts that the rules are made of, per document.

    Words are runs of non-blank characters; null texts have none.  A word
    counts as repeated if it lies in a run of three words found twice or more
    in its text, and a line if it has a word and equals an earlier line.
    """
    parts = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"))
    count = lambda chars: (F.char_length("text") - F.char_length(F.regexp_replace("text", f"[{chars}]+", ""))).cast("long")
    words = parts.select(
        "row", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"),
        count("#*$%&|<>").alias("n_symbols"), count("A-Z").alias("n_upper"), count("!").alias("n_exclamations"))
    word = lambda i: F.get("words", i)
    hashed = words.withColumn("runs", F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.shiftright(F.xxhash64(w, word(i + 1), word(i + 2)), 1)))
    # hash and place in one number, the place in units below n: once sorted, a repeated run stands next to its like
    n = F.size("runs")
    place = lambda x: F.pmod(x, n)
    ordered = hashed.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < n, F.sort_array(
        F.transform("runs", lambda h, i: h - place(h) + i))))
    same = lambda x, i: (x - place(x) == F.get("runs", i - 1) - place(F.get("runs", i - 1))) \
        | (x - place(x) == F.get("runs", i + 1) - place(F.get("runs", i + 1)))
    starts = ordered.withColumn("starts", F.sort_array(F.transform(F.filter("runs", same), place)))
    covered = F.aggregate(F.transform("starts", lambda a, i: F.least(F.lit(3).cast("long"), F.coalesce(
        F.get("starts", i + 1) - a, F.lit(3)))), F.lit(0).cast("long"), lambda x, y: x + y)
    return starts.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"), "n_upper", "n_exclamations")


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """FOIL's information gain of narrowing a rule's (bad, good) texts."""
    share = lambda bad, good: math.log2(bad / (bad + good))
    return after[0] * (share(*after) - share(*before)) if after[0] else 0.0


def learn_rules(cells: list[tuple[tuple[int, ...], int, int, int]], least_precision: float = 0.9,
                least_covered: int = 5) -> list[list[tuple[int, int, bool]]]:
    """Rules for bad texts, from counted cells (bin of each feature, half, bad, good).

    A rule is a list of conditions (feature, bin, above): the feature's bin is
    above, or not above, that bin.  Rules that are right for less than
    ``least_precision`` of the texts they cover in the second half end the list.
    """
    holds = lambda rule, bins: all((bins[f] > b) == above for f, b, above in rule)

    def covered(rule, half):
        own = [c for c in left if c[1] == half and holds(rule, c[0])]
        return sum(c[2] for c in own), sum(c[3] for c in own)

    precision = lambda bad, good: (bad + 1) / (bad + good + 2)
    left, rules = cells, []
    options = sorted({(f, b, above) for bins, *_ in cells for f, x in enumerate(bins)
                      for b, above in ((x, False), (x - 1, True)) if b >= 0})
    while True:
        rule, now = [], covered([], 0)
        while now[0] and now[1]:
            narrowed = [(covered([*rule, option], 0), option) for option in options if option not in rule]
            after, best = max(narrowed, key=lambda x: (_gain(now, x[0]), x[0]), default=(now, None))
            if best is None or _gain(now, after) <= 0:
                break
            rule, now = [*rule, best], after
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (precision(*covered(r, 1)), -len(r)),
                   default=[])
        bad, good = covered(rule, 1)
        if not rule or bad < least_covered or bad < least_precision * (bad + good):
            return rules
        rules.append(rule)
        left = [c for c in left if not holds(rule, c[0])]


def judge_quality(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row``, its statistics, ``base_failed``, ``kept`` and the number of the ``rule`` that rejects it.

    ``base_failed``: fewer than 50 words, or over half of them repeated.  The
    other texts are judged by rules learned from those with a ``quality`` (0 or
    1) in ``labels`` by doc_id.  All labelled texts are counted, in at most
    7**6 cells, which bounds what the driver gets.  Without usable labels the
    base rule decides alone.  Null and empty texts fail it; repeated rows are
    judged alike.
    """
    extra = [] if keep is None or "doc_id" in keep else ["doc_id"]
    keep = docs.columns if keep is None else keep
    counted = LineageCutter(docs.sparkSession, "quality").cut(statistics(docs, [*keep, *extra])) \
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    truth = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("labelled"), "quality")
    known = counted.where(~F.col("base_failed")).join(truth, F.col("row.doc_id") == F.col("labelled"))
    measures = [F.expr(f) for f in FEATURES]
    cuts = known.agg(*[F.percentile_approx(m, QUANTILES, 10_000) for m in measures]).first()
    cuts = [sorted(set(c or [])) for c in cuts]
    bins = [reduce(lambda a, b: a + b, [(m > c).cast("int") for c in own], F.lit(0)) for m, own in zip(measures, cuts)]
    cells = known.groupBy(F.array(*bins).alias("bins"), F.pmod(F.xxhash64("labelled"), F.lit(2)).alias("half")) \
        .agg(F.sum(1 - F.col("quality")), F.sum("quality")).collect()
    rules = learn_rules(sorted((tuple(c[0]), int(c[1]), int(c[2]), int(c[3])) for c in cells))
    verdict = rules_expression(rules, cuts)
    return counted.withColumn("rule", F.when(~F.col("base_failed"), verdict)) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()) \
        .withColumn("row", F.struct(*[F.col(f"row.`{c}`") for c in keep]))


def rules_expression(rules: list, cuts: list[list[float]]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    measures = [F.expr(f) for f in FEATURES]
    out = F.lit(None).cast("int")
    for number, rule in reversed([*enumerate(rules, 1)]):
        tests = [measures[f] > cuts[f][b] if above else measures[f] <= cuts[f][b] for f, b, above in rule]
        out = F.when(reduce(lambda a, b: a & b, tests), number).otherwise(out)
    return out
