"""Quality rules learned as a decision list over text statistics.

The statistics are Spark expressions over whole texts.  From labelled rows,
sequential covering learns rules that reject poor text: a rule grows by the
threshold condition with the best information gain until it covers no good
row, is pruned on rows held back, and the rows it covers are set aside before
the next rule is sought.  The result is an ordered list of readable conditions
and becomes one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: At most so many labelled rows, in the order of a hash of their id, are learned from.
LABELLED_ROWS = 8000
MAX_RULES = 12
MIN_PRECISION = 0.9

#: What rules may test: each a ratio of the counted statistics.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules and the base checks read.

    Null texts count as empty.  ``n_repeat_words`` counts the words that lie in
    a three-word window found at least twice in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    docs = docs.withColumns({
        "_words": F.array_remove(F.split(text, f"[{SPACE}]+"), ""),
        "_lines": lines,
        "_marks": F.regexp_replace(text, r"[^#*$%&|<>!A-Z]+", "")})
    window = lambda i: F.xxhash64(*(F.get("_words", i + j) for j in range(3)))
    docs = docs.withColumn("_windows", F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), window)).otherwise(F.array().cast("array<bigint>")))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(some, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: F.coalesce(F.get("_sorted", i)["h"] == x["h"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, i: F.struct((acc["n"] + i + 3 - F.greatest(acc["upto"], i)).alias("n"), (i + 3).alias("upto")))
    marks_without = lambda chars: F.length("_marks") - F.length(F.regexp_replace("_marks", chars, ""))
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": marks_without("[^!A-Z]+").cast("long"),
        "n_exclamations": marks_without("!+").cast("long"),
        "n_capitals": marks_without("[A-Z]+").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered["n"], F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_marks", "_windows", "_sorted")


def base_failed() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return (rows[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(c.holds(rows) for c in rule)])


def _grow(rows: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while (inside & ~poor).any() and len(rule) < 4:
        p, n = (inside & poor).sum(), (inside & ~poor).sum()
        best, gain = None, 1e-9
        for feature, values in rows.items():
            values, target = values[inside], poor[inside]
            order = np.argsort(values)
            values, hits = values[order], np.cumsum(target[order])
            cuts = np.flatnonzero(values[1:] > values[:-1])
            for above in (False, True):
                covered = len(values) - cuts - 1 if above else cuts + 1
                good = p - hits[cuts] if above else hits[cuts]
                gains = good * (np.log2(np.maximum(good, 1e-9) / covered) - log2(p / (p + n)))
                if len(cuts) and gains.max() > gain:
                    i = cuts[gains.argmax()]
                    gain, best = gains.max(), Condition(feature, above, float((values[i] + values[i + 1]) / 2))
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def learn(rows: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = MIN_PRECISION, max_rules: int = MAX_RULES) -> list[Rule]:
    """Ordered rejecting rules; every third row is held back for pruning.

    Learning ends with the first rule that is not right often enough on the
    rows held back, so with few or contradictory labels nothing is rejected.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    held = np.arange(len(poor)) % 3 == 0
    while len(rules) < max_rules and (left & ~held & poor).sum() >= 5:
        grow = left & ~held
        rule = _grow({k: v[grow] for k, v in rows.items()}, poor[grow])
        check = {k: v[left & held] for k, v in rows.items()}
        target = poor[left & held]

        def worth(r: Rule) -> float:
            inside = _holds(r, check, len(target))
            return ((inside & target).sum() - (inside & ~target).sum()) / max(1, inside.sum())

        rule = max((rule[:i] for i in range(len(rule), 0, -1)), key=worth, default=())
        inside = _holds(rule, check, len(target))
        if not rule or inside.sum() < 3 or (inside & target).sum() < min_precision * inside.sum():
            break
        rules.append(rule)
        left &= ~_holds(rule, rows, len(poor))
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                labelled_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Rules from documents labelled 0 (poor) or 1; only their statistics reach the driver."""
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(labelled_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")
    rated = with_statistics(texts, "_text").select("_id", "_label", base_failed().alias("_failed"), *(F.expr(e).cast("double").alias(k) for k, e in FEATURES.items()))
    found = sorted((r for r in rated.limit(2 * labelled_rows).collect() if not r["_failed"]), key=tuple)
    return learn({k: np.array([r[k] for r in found], float) for k in FEATURES}, np.array([r["_label"] == 0 for r in found], bool))


def verdict(rules: list[Rule]) -> Column:
    """True unless one of the rules rejects, as one ordered conditional expression."""
    out = None
    for rule in rules:
        condition = F.lit(True)
        for part in rule:
            condition = condition & part.column()
        out = F.when(condition, F.lit(False)) if out is None else out.when(condition, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def rate(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``docs`` with its statistics, ``base_failed`` and ``kept``.

    Columns of the same names are replaced.  Every row is rated, repeated ones alike.
    """
    return (with_statistics(docs, text_col).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def drop_poor(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns.

    A plain filter on ``kept`` would be moved below the statistics, with a copy
    of their whole computation for every mention.  Filters do not move below a
    column of row numbers, so one is added and named in the condition.
    """
    rated = rate(docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text")), rules, "_text")
    numbered = rated.withColumn("_number", F.monotonically_increasing_id())
    return numbered.where(F.col("kept") & (F.col("_number") >= 0)).select("_row.*")
