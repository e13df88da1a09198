"""Quality rules learned as a decision list.

A rule is a conjunction of thresholds on text statistics, such as
``n_symbols / n_words >= 0.2``.  Rules are learned one after another: each
grows by the threshold that best parts the bad texts from the good ones left,
is pruned on texts set aside, and covers its texts before the next is grown.
The list becomes one conditional Spark expression that names the rule a text
fails, so it can be read, stored and applied to any number of texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_statistics import text_counts

# Labelled texts used to learn: at most so many, chosen by a hash of their id.
MAX_LABELLED = 10_000

# Statistics that rules may use, as SQL over the counts of a text.
STATISTICS = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "dup_lines": "n_dup_lines",
    "listed_words": "n_listed_words",
}
MAX_CONDITIONS = 3
LEAST_PRECISION = 0.9
LEAST_COVERED = 5
THRESHOLDS = 64

# A word is listed if LEAST_COVERED bad-worded texts have it, and so many times the share of the others.
# A share of all bad-worded texts is not asked for: it would leave out the words of smaller languages.
LISTED_TIMES = 20


class Condition(NamedTuple):
    """``statistic >= threshold`` if ``above``, else ``statistic < threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: pd.DataFrame) -> np.ndarray:
        return (values[self.statistic].to_numpy() >= self.threshold) == self.above

    def sql(self) -> str:
        return f"{STATISTICS[self.statistic]} {'>=' if self.above else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Sequence[Condition], values: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule]) if rule else np.ones(len(values), bool)


def _grow(values: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the condition of the highest information gain until only bad texts are left."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    for _ in range(MAX_CONDITIONS):
        if not (~bad & inside).any():
            break
        p, n = np.count_nonzero(bad & inside), np.count_nonzero(~bad & inside)
        best, best_gain = None, 1e-9
        for name in values:
            column = values[name].to_numpy()[inside]
            hit = bad[inside]
            thresholds = np.unique(column)
            if len(thresholds) > THRESHOLDS:
                thresholds = np.unique(np.quantile(column, np.linspace(0, 1, THRESHOLDS), method="nearest"))
            for threshold in thresholds:
                above = column >= threshold
                for side, chosen in ((True, above), (False, ~above)):
                    p1, all1 = np.count_nonzero(hit & chosen), np.count_nonzero(chosen)
                    gain = p1 * (np.log2(p1 / all1) - np.log2(p / (p + n))) if p1 else 0
                    if gain > best_gain:
                        best, best_gain = Condition(name, side, float(threshold)), gain
        if best is None:
            break
        # A closer threshold on the same side replaces the earlier one.
        rule = [c for c in rule if c[:2] != best[:2]] + [best]
        inside &= best.holds(values)
    return tuple(rule)


def _prune(rule: Rule, values: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, float, int]:
    """The opening conditions that part unseen texts best, their precision and the bad texts covered."""
    best, best_worth = ((), 0.0, 0), 0.0
    for length in range(1, len(rule) + 1):
        inside = _covers(rule[:length], values)
        p, total = np.count_nonzero(inside & bad), np.count_nonzero(inside)
        worth = (p + 1) / (total + 2)  # few texts count for less
        if worth > best_worth:
            best, best_worth = (rule[:length], p / max(total, 1), p), worth
    return best


def learn_rules(values: pd.DataFrame, bad: np.ndarray) -> list[Rule]:
    """Rules for bad texts, in the order found; each third text is set aside for pruning."""
    aside = np.arange(len(bad)) % 3 == 0
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while np.count_nonzero(bad & left & ~aside) >= LEAST_COVERED:
        grown = _grow(values[left & ~aside], bad[left & ~aside])
        rule, precision, covered = _prune(grown, values[left & aside], bad[left & aside])
        if precision < LEAST_PRECISION or covered < LEAST_COVERED:
            break
        rules.append(rule)
        left &= ~_covers(rule, values)
    return rules


def failed_rule(rules: Sequence[Rule]) -> Column:
    """Text of the first rule that holds, null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        condition = " AND ".join(c.sql() for c in rule)
        out = F.when(F.expr(condition), F.lit(condition)).otherwise(out)
    return out


def telling_words(texts: DataFrame) -> list[str]:
    """Words that mark texts with a true ``flag``: found in several of them and rare elsewhere."""
    distinct = texts.select("flag", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x00-/:-`{-\x7F]+"))).alias("word"))
    sizes = texts.agg(F.count_if("flag"), F.count_if(~F.col("flag"))).first()
    inside, outside = F.count_if("flag") / max(sizes[0], 1), F.count_if(~F.col("flag")) / max(sizes[1], 1)
    words = (
        distinct.filter("word != ''").groupBy("word").agg(inside.alias("inside"), outside.alias("outside"), F.count_if("flag").alias("n"))
        .filter((F.col("n") >= LEAST_COVERED) & (F.col("inside") >= LISTED_TIMES * F.col("outside")))
    )
    return [r["word"] for r in words.orderBy(F.desc("n"), "word").collect()]


class Learned(NamedTuple):
    """A decision list and the words that its statistic ``listed_words`` counts."""

    rules: list[Rule]
    words: list[str]


def learn(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_id: str, poor: Column, foul: Column) -> Learned:
    """Learn from labelled texts which are ``poor`` or ``foul``-worded (both conditions on ``labels``).

    Uses at most ``MAX_LABELLED`` labels.  Labels with a null id or condition,
    and those of no document, are left out; copies of a text count once.
    Without bad examples no rule is learned.
    """
    marks = (
        labels.select(F.col(label_id).alias("_label_id"), (poor | foul).alias("bad"), foul.alias("flag"))
        .dropna()
        .orderBy(F.xxhash64("_label_id"), "_label_id")
        .limit(MAX_LABELLED)
    )
    texts = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(marks), F.col("id") == F.col("_label_id"))
        .groupBy("text")
        .agg(F.bool_or("bad").alias("bad"), F.bool_or("flag").alias("flag"), F.min("id").alias("id"))
        .checkpoint()
    )
    words = telling_words(texts)
    columns = [F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()]
    values = text_counts(texts, "text", words).select("id", "bad", *columns).toPandas().sort_values("id", ignore_index=True)
    return Learned(learn_rules(values[list(STATISTICS)], values["bad"].to_numpy(bool)), words)


def apply_rules(docs: DataFrame, text_col: str, learned: Learned) -> DataFrame:
    """The other columns of ``docs``, the counts of its text, and the ``failed`` rule or null."""
    return text_counts(docs, text_col, learned.words).withColumn("failed", failed_rule(learned.rules))
