"""Quality rules: a decision list learned from labelled documents.

Sequential covering learns one rule at a time. A rule is a conjunction of thresholds on text
statistics; it grows condition by condition on two thirds of the labelled documents and is cut
back to the length that does best on the last third. Documents that a rule covers are set
aside before the next one is learned. The result is an ordered list that reads as Spark
conditions, so that it can be reviewed, stored and applied without any Python on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import OTHER_WHITE, packed, possibly_in, read, words
from fleetlake.session import stage

SYMBOLS = "#*$%&|<>"
#: What conditions are set on: statistics that do not depend on a text's length.
FEATURES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value, limit = F.expr(FEATURES[self.feature]), F.lit(self.threshold)
        return value > limit if self.above else value <= limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order, each a conjunction; a document that one of them covers is rejected."""

    rules: tuple[tuple[Condition, ...], ...]

    def fired(self) -> Column:
        """The number of the first rule that covers a document, from 1; null if none does."""
        chosen = F.lit(None).cast("int")
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            chosen = F.when(_all(rule), F.lit(number)).otherwise(chosen)
        return chosen

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(map(str, rule)) for rule in self.rules)


def _all(rule: tuple[Condition, ...]) -> Column:
    whole = F.lit(True)
    for condition in rule:
        whole = whole & condition.column()
    return whole


def with_statistics(rows: DataFrame) -> DataFrame:
    """Add the statistics of ``row.text`` to packed rows.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line) and n_repeat_words (words inside a three-word window that occurs
    twice or more in the text). All are 0 for a null or empty text.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.translate(line, " " + OTHER_WHITE, "") != ""
    )
    windows = F.expr(
        """CASE WHEN size(words) < 3 THEN array() ELSE transform(
               sequence(0, size(words) - 3),
               i -> xxhash64(words[i], words[i + 1], words[i + 2])) END"""
    )
    # Sorting brings equal windows together; only texts that repeat one pay for it.
    sorted_windows = F.expr(
        """CASE WHEN size(array_distinct(windows)) = size(windows) THEN array()
           ELSE sort_array(transform(windows, (w, i) -> struct(w AS w, i AS i))) END"""
    )
    repeated = F.expr(
        """size(array_distinct(flatten(transform(
               filter(sorted_windows, (x, k) ->
                   coalesce(x.w = get(sorted_windows, k - 1).w, false)
                   OR coalesce(x.w = get(sorted_windows, k + 1).w, false)),
               x -> array(x.i, x.i + 1, x.i + 2)))))"""
    )
    statistics = [
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, " " + OTHER_WHITE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
    ]
    # As output of a generator they are worked out once, however often a filter above uses them.
    return (
        rows.withColumn("words", words(F.col("row.text")))
        .withColumn("windows", windows)
        .withColumn("sorted_windows", sorted_windows)
        .withColumn("lines", lines)
        .select(*rows.columns, F.inline(F.array(F.struct(*statistics))))
    )


def learn_rules(
    labelled: DataFrame,
    steps: int = 48,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.95,
    min_covered: int = 5,
) -> DecisionList:
    """Learn a decision list from rows with statistics, ``doc_id`` and ``quality`` (1 or 0).

    ``steps`` thresholds per feature and class are tried, taken from the quantiles of all
    labelled rows. Every step of the search is one Spark aggregate, whose result has at most
    one row per feature, threshold, class and part. A rule is accepted if at least
    ``min_covered`` documents of the part kept for pruning fall under it and ``min_precision``
    of them are labelled 0. Rows without a label and those that fail the base limits anyway are
    left out; without labels of both kinds the list is empty.
    """
    names = list(FEATURES)
    rows = labelled.where(F.col("quality").isin(0, 1) & ~F.expr(BASE_FAILED)).select(
        (F.col("quality") == 0).alias("bad"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
        *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()],
    )
    shares = F.array(*[F.lit((i + 0.5) / steps) for i in range(steps)])
    quantiles = (
        rows.groupBy("bad")
        .agg(*[F.percentile_approx(name, shares, F.lit(10_000)).alias(name) for name in names])
        .collect()
    )
    if len(quantiles) < 2:
        return DecisionList(())
    grid = {name: sorted({value for row in quantiles for value in row[name]}) for name in names}
    # The number of thresholds below a value says on which side of each of them it lies.
    places = [
        F.size(F.filter(F.array(*map(F.lit, grid[name])), _less_than(F.col(name))))
        for name in names
    ]
    rows = stage(rows.select("*", F.array(*places).alias("places")), "labelled-statistics")
    rules: list[tuple[Condition, ...]] = []
    value = {name: F.col(name) for name in names}

    def holds(rule: tuple[Condition, ...]) -> Column:
        whole = F.lit(True)
        for c in rule:
            limit = F.lit(c.threshold)
            whole = whole & (value[c.feature] > limit if c.above else value[c.feature] <= limit)
        return whole

    while len(rules) < max_rules:
        left = rows
        for rule in rules:
            left = left.where(~holds(rule))
        rule, tried = (), []
        while len(rule) < max_conditions:
            best = _best_condition(left.where(holds(rule)), names, grid)
            if best is None:
                break
            rule = (*rule, best[0])
            bad, good = best[1]
            tried.append(((bad - good) / (bad + good + 1), bad, good, rule))
        if not tried:
            break
        _, bad, good, rule = max(tried, key=lambda found: found[0])
        if bad < min_covered or bad < min_precision * (bad + good):
            break
        rules.append(rule)
    return DecisionList(tuple(rules))


def _less_than(value: Column):
    return lambda threshold: threshold < value


def _best_condition(
    rows: DataFrame, names: list[str], grid: dict[str, list[float]]
) -> tuple[Condition, tuple[int, int]] | None:
    """The condition with the highest information gain on the growing part, and how many bad
    and good documents of the held part it leaves; None if no condition gains anything."""
    counts: dict[tuple[int, int], list[int]] = {}
    for row in (
        rows.select("bad", "held", F.posexplode("places").alias("feature", "place"))
        .groupBy("bad", "held", "feature", "place")
        .count()
        .collect()
    ):
        cell = counts.setdefault((row["feature"], row["place"]), [0, 0, 0, 0])
        cell[2 * row["held"] + (not row["bad"])] += row["count"]
    best, gain = None, 1e-9
    for number, name in enumerate(names):
        whole = [sum(c[k] for (f, _), c in counts.items() if f == number) for k in range(4)]
        if not whole[0] or not whole[1]:
            return None
        before = math.log2(whole[0] / (whole[0] + whole[1]))
        below = [0, 0, 0, 0]
        for place, threshold in enumerate(grid[name]):
            below = [a + b for a, b in zip(below, counts.get((number, place), [0] * 4))]
            for above in (False, True):
                left = [w - b for w, b in zip(whole, below)] if above else below
                if left[0]:
                    found = left[0] * (math.log2(left[0] / (left[0] + left[1])) - before)
                    if found > gain or (above and found == gain):  # of equals, the strictest
                        best, gain = (Condition(name, above, threshold), (left[2], left[3])), found
    return best


def reject_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the base limits nor the learned rules reject, unchanged.

    The rules are learned from the labelled ones among these documents.
    """
    labels = labels.select("doc_id", "quality")
    labelled = possibly_in(packed(documents.select("doc_id", "text")), F.col("row.doc_id"), labels)
    statistics = with_statistics(labelled.where("possible").select("row"))
    statistics = statistics.select("row.doc_id", *statistics.columns[1:])
    rules = learn_rules(stage(statistics.join(labels, "doc_id"), "training-statistics"))
    judged = with_statistics(packed(documents))
    return judged.where(~F.expr(BASE_FAILED) & rules.fired().isNull()).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document: ``kept`` is false if it fails the base limits
    (under 50 words, or over half of its words repeated) or a learned rule covers it.

    ``rule`` is the number of that rule in the learned list, else null.
    """
    statistics = stage(
        with_statistics(packed(read(spark, folder, "documents").select("doc_id", "text"))).select(
            "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        ),
        "text-statistics",
    )
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    rules = learn_rules(statistics.join(labels, "doc_id"))
    return statistics.select(
        "*", F.expr(BASE_FAILED).alias("base_failed"), rules.fired().alias("rule")
    ).select("*", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))
