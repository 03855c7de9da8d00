"""Quality rules learned from labels: an ordered list of threshold conditions.

Text statistics and verdicts are plain column expressions. Learning is
sequential covering: grow a conjunction of thresholds that picks out bad
texts, prune it on rows kept aside, add it to the list, leave out what it
covers and go on with the rest. The list reads as
``CASE WHEN repeat_share >= 0.4 THEN false WHEN ... ELSE true END``.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.blocks import GAP_CHARS, WORD_GAP, documents, kept
from ordertide.session import run_folder
from ordertide.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]


class Condition(NamedTuple):
    feature: str
    above: bool  # at or above the threshold, else below it
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold


Rule = list[Condition]


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _repeated(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are compared by 64-bit hashes. Only a text with a repeated window
    pays for sorting them.
    """

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(sorted_: Column) -> Column:
            same = lambda w, k: F.coalesce(F.get(sorted_, k)["h"] == w["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(sorted_, lambda w, k: same(w, k - 1) | same(w, k + 1)), lambda w: w["i"]))

        def span(places: Column) -> Column:
            gaps = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
            return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

        return _bind(_bind(placed, again), span)

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(windows))

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(_bind(F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), count))


def measures(text: Column) -> Column:
    """A struct of the counts in MEASURES for a text; a null text counts as an empty one."""

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: _without(x, GAP_CHARS) != "")
        of_words = lambda w: F.struct(F.size(w).alias("n_words"), _repeated(w).alias("n_repeat_words"))
        words = _bind(F.filter(F.split(t, WORD_GAP), lambda w: w != ""), of_words)
        less = lambda chars: F.length(t) - F.length(_without(t, chars))
        return F.struct(
            words["n_words"].cast("long").alias("n_words"),
            F.length(_without(t, GAP_CHARS)).cast("long").alias("word_chars"),
            less(SYMBOLS).cast("long").alias("n_symbols"),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            words["n_repeat_words"].cast("long").alias("n_repeat_words"),
            less("!?").cast("long").alias("n_marks"),
            (F.length(t) - F.length(F.regexp_replace(t, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        )

    return _bind(F.coalesce(text, F.lit("")), counts)


def base_failed() -> Column:
    """Under 50 words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features() -> dict[str, Column]:
    """What rules may ask of a text: shares and means of its counts."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "mean_word_chars": per("word_chars", "n_words"),
        "symbol_share": per("n_symbols", "word_chars"),
        "dup_lines_per_word": per("n_dup_lines", "n_words"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "mark_share": per("n_marks", "word_chars"),
        "capital_share": per("n_capitals", "word_chars"),
    }


def with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns(features())


def _covers(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def _candidates(rows: DataFrame, names: list[str], steps: int = 24) -> dict[str, list[float]]:
    """Thresholds to try for each feature: the quantiles of bad and of good texts."""
    at = [k / steps for k in range(steps + 1)]
    found = rows.groupBy("bad").agg(*[F.percentile_approx(n, at, 2000).alias(n) for n in names]).collect()
    return {n: sorted({v for r in found for v in r[n] or []}) for n in names}


def _counts_by_bin(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[str, dict[int, tuple[int, int]]]:
    """Bad and good rows by feature and bin; bin k holds values from threshold k - 1 up to threshold k."""

    def bin_of(feature: str, steps: list[float]) -> Column:
        passed = F.filter(F.array(*map(F.lit, steps)), lambda x: x <= F.col(feature))
        return F.struct(F.lit(feature).alias("feature"), F.size(passed).alias("bin"))

    bins = [bin_of(feature, steps) for feature, steps in thresholds.items() if steps]
    if not bins:
        return {}
    counted = rows.select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.feature", "b.bin")
    found: dict[str, dict[int, tuple[int, int]]] = {n: {} for n in thresholds}
    for r in counted.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect():
        found[r["feature"]][r["bin"]] = (r["bad"], r["good"])
    return found


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition that gains most information about bad rows, and the good rows it still covers."""
    best, gain, left = None, 0.0, 0
    for feature, bins in _counts_by_bin(rows, thresholds).items():
        bad, good = (sum(b[k] for b in bins.values()) for k in (0, 1))
        if not bad:
            continue
        before = log2(bad / (bad + good))
        low_bad = low_good = 0
        for k, threshold in enumerate(thresholds[feature]):
            low_bad, low_good = (x + y for x, y in zip((low_bad, low_good), bins.get(k, (0, 0))))
            for above, p, n in ((True, bad - low_bad, good - low_good), (False, low_bad, low_good)):
                if p and (worth := p * (log2(p / (p + n)) - before)) > gain + 1e-9:
                    best, gain, left = Condition(feature, above, threshold), worth, n
    return best, left


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """Drop last conditions while that sets bad rows apart better; the rule with its bad and good rows."""
    heads = [rule[: k + 1] for k in range(len(rule))]
    counts = rows.agg(*[F.count_if(_covers(r) & (F.col("bad") == b)) for r in heads for b in (True, False)]).first()
    value = lambda k: ((counts[2 * k] - counts[2 * k + 1]) / max(1, counts[2 * k] + counts[2 * k + 1]), -k)
    k = max(range(len(heads)), key=value)
    return heads[k], counts[2 * k], counts[2 * k + 1]


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, least_precision: float = 0.9, least_bad: int = 5) -> list[Rule]:
    """Rules that pick out bad texts from rows with the features, doc_id and a boolean ``bad``.

    A third of the rows, by a hash of doc_id, prunes. Learning stops at a rule
    that finds fewer than ``least_bad`` bad rows there, or is right less often
    than ``least_precision``. Without rows of
    both kinds there are no rules.
    """
    names = list(features())
    rules: list[Rule] = []
    rest = labelled.withColumn("prunes", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    thresholds = _candidates(rest, names)
    while len(rules) < most_rules:
        rule: Rule = []
        while len(rule) < most_conditions:
            condition, good = _best_condition(rest.filter(~F.col("prunes") & _covers(rule)), thresholds)
            if condition is None:
                break
            rule.append(condition)
            if not good:
                break
        if not rule:
            break
        rule, bad, good = _prune(rest.filter("prunes"), rule)
        if bad < max(1, least_bad) or bad < least_precision * (bad + good):
            break
        rules.append(rule)
        rest = rest.filter(~_covers(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True where a text passes the base limits and no rule applies to it."""
    kept = F.when(base_failed(), F.lit(False))
    for rule in rules:
        kept = kept.when(_covers(rule), F.lit(False))
    return kept.otherwise(F.lit(True))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of each text."""
    return docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", *[F.col(f"m.{n}").alias(n) for n in MEASURES])


def labelled_rows(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """The features of labelled texts that pass the base limits, with ``bad``."""
    marks = labels.filter("quality in (0, 1)").select("doc_id", (F.col("quality") == 0).alias("bad"))
    return with_features(stats.filter(~base_failed()).join(marks, "doc_id")).select("doc_id", "bad", *features())


def _learn(stats: DataFrame, labels: DataFrame, folder: str) -> list[Rule]:
    labelled_rows(stats, labels).write.parquet(f"{folder}/labelled")
    return learn_rules(stats.sparkSession.read.parquet(f"{folder}/labelled"))


def learn_from(docs: DataFrame, labels: DataFrame, folder: str) -> tuple[DataFrame, list[Rule]]:
    """Measure all texts once, written under ``folder``, and learn rules from those that ``labels`` marks."""
    stats = kept(measured(docs), f"{folder}/measures")
    return stats, _learn(stats, labels, folder)


def _with_measures(docs: DataFrame) -> DataFrame:
    """Each document as one column, so that its names clash with none, beside the counts of its text."""
    return docs.select(F.struct("*").alias("_doc"), measures(F.col("text")).alias("_m")).select("_doc", "_m.*")


def _passed(rows: DataFrame, names: list[str], rules: list[Rule]) -> DataFrame:
    return with_features(rows).filter(verdict(rules)).select(*[F.col("_doc")[n].alias(n) for n in names])


def passing(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return _passed(_with_measures(docs), docs.columns, rules)


def without_junk(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """The documents that pass rules learned from ``labels``; null and empty texts fail.

    Measuring takes most of the time, so the documents are written under
    ``folder`` with their counts, once for learning and judging.
    """
    rows = kept(_with_measures(docs), f"{folder}/measures")
    return _passed(rows, docs.columns, _learn(rows.withColumn("doc_id", F.col("_doc.doc_id")).drop("_doc"), labels, folder))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and verdict of every document, by rules learned from the labels table."""
    stats, rules = learn_from(documents(spark, data_dir), read_table(spark, data_dir, "labels"), run_folder(spark, "quality_rules"))
    return with_features(stats).select("doc_id", *MEASURES[:5], base_failed().alias("base_failed"), verdict(rules).alias("kept"))
