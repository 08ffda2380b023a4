"""Document quality rules: a learned decision list over text statistics.

Every text is reduced to a few counts. From a bounded sample of labelled
documents, sequential covering learns an ordered list of threshold
conjunctions that recognise poor documents: each rule is grown condition by
condition, pruned on held-back rows, and the rows it covers are set aside
before the next one. The list becomes one Spark ``CASE WHEN`` expression, so
judging the corpus is a single pass over the text without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.readers import table_file

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper_words", "n_exclamations",
]
# Ratios that don't drift with a text's length or language.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper_words", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}
# Labelled documents used for learning, at most; chosen by a hash of the id.
MAX_LABELLED = 20_000


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return covered.count(1)


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all zero for a missing or empty one."""
    if not text:
        return (0,) * len(COUNTS)
    # bytes.split() separates at exactly the six ASCII blanks.
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
        text.count("!"),
    )


def _count_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")


def text_counts(text: str) -> Column:
    """Struct of ``COUNTS`` for the column named ``text``."""
    return F.pandas_udf(_count_texts, ", ".join(f"{name} long" for name in COUNTS))(text)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, counts: Column) -> Column:
        over, under = FEATURES[self.feature]
        value = counts[over] / F.greatest(counts[under], F.lit(1))
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    mask = np.ones(len(rows), bool)
    for condition in rule:
        mask &= condition.holds(rows)
    return mask


def _grow(rows: pd.DataFrame, bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < max_conditions and bad[inside].any() and not bad[inside].all():
        share = np.log2(bad[inside].mean())
        best, best_gain = None, 1e-9
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            cuts = np.unique(np.quantile(values[inside], np.linspace(0, 1, 65)))
            for threshold in (cuts[1:] + cuts[:-1]) / 2:
                high = values > threshold
                for above, mask in ((True, inside & high), (False, inside & ~high)):
                    hits = int((bad & mask).sum())
                    if hits:
                        gain = hits * (np.log2(hits / mask.sum()) - share)
                        if gain > best_gain:
                            best, best_gain = Condition(feature, above, float(threshold)), gain
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def _precision(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> tuple[float, int]:
    mask = _covered(rule, rows)
    hits = int((bad & mask).sum())
    return (hits + 1) / (int(mask.sum()) + 2), hits


def learn_rules(
    rows: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.95, max_rules: int = 20, max_conditions: int = 4
) -> list[Rule]:
    """Ordered rules that cover rows marked ``bad``, from a table of ``FEATURES``.

    Two rows of three grow a rule, the third prunes it: trailing conditions
    go while that doesn't lower the precision on the held-back rows. Learning
    stops at the first rule that covers no further bad row or whose precision
    over all rows is under ``min_precision``. No labels, or labels of one kind
    only, give no rules.
    """
    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    held = np.arange(len(rows)) % 3 == 2
    while len(rules) < max_rules and bad[left].any():
        grow = left & ~held
        rule = _grow(rows[grow], bad[grow], max_conditions)
        prune = left & held
        while len(rule) > 1:
            shorter = rule[:-1]
            if _precision(shorter, rows[prune], bad[prune])[0] < _precision(rule, rows[prune], bad[prune])[0]:
                break
            rule = shorter
        if not rule:
            break
        mask = _covered(rule, rows) & left
        hits = int((bad & mask).sum())
        if not hits or hits / mask.sum() < min_precision:
            break
        rules.append(rule)
        left &= ~mask
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn quality rules from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    At most ``max_labelled`` labelled documents are used, picked by a hash of
    their id. A document labelled twice counts with its lower label; labels
    other than 0 and 1 are ignored.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # The chosen ids are bounded by max_labelled, so they can be broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (
        sample.select("doc_id", "quality", text_counts("text").alias("c"))
        .select("doc_id", "quality", "c.*")
        .toPandas()
        .sort_values(["doc_id", *COUNTS], ignore_index=True)
    )
    rows = rows.sample(frac=1.0, random_state=0, ignore_index=True)
    table = pd.DataFrame({name: rows[a] / rows[b].clip(lower=1) for name, (a, b) in FEATURES.items()})
    return learn_rules(table, (rows["quality"] == 0).to_numpy(bool))


def fired_rule(rules: list[Rule], counts: Column) -> Column:
    """Number (from 1) of the first rule that holds, NULL when none does."""
    fired = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(counts)
        fired = F.when(holds, F.lit(number)).otherwise(fired)
    return fired


def judge(docs: DataFrame, rules: list[Rule], out: str = "judged") -> DataFrame:
    """Add struct ``out``: the counts, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of the words repeated.
    ``kept`` is false for those and for documents that a rule recognises. A
    missing or empty text has no words and so fails. All other columns stay.
    """
    counts = F.col(f"`{out}`")
    judged = docs.withColumn(out, text_counts("text"))
    failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    rule = fired_rule(rules, counts)
    return judged.withColumn(
        out,
        F.struct(
            *[counts[name].alias(name) for name in COUNTS],
            failed.alias("base_failed"),
            rule.alias("rule"),
            (~failed & rule.isNull()).alias("kept"),
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of the learned rules for every document."""
    docs = spark.read.parquet(table_file(data_dir, "documents")).select("doc_id", "text")
    rules = fit_rules(docs, spark.read.parquet(table_file(data_dir, "labels")))
    return judge(docs, rules).select("doc_id", "judged.*").select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "rule", *COUNTS[5:]
    )
