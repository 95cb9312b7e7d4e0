"""Quality rules whose thresholds follow the data of each language and source."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Rule:
    """One adaptive rule: a measure may stray so many spreads from the middle half of its group.

    The spread is the group's interquartile range, but at least `least_spread`,
    so that a group in which nearly all documents agree does not reject
    every small deviation.
    """

    name: str
    least_spread: float
    low: bool = False
    high: bool = True


RULES = (
    Rule("symbols_per_word", 0.02),
    Rule("dup_line_share", 0.15),
    Rule("repeat_word_share", 0.1),
    Rule("mean_word_length", 0.5, low=True),
)


def _measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, SPACES))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        inside = bytearray(len(words))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                inside[i : i + 3] = b"\1\1\1"
        repeated = sum(inside)
    return (
        len(words),
        len(text or "") - spaces,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
    )


def text_measures(text: Column | str) -> Column:
    """Counts over the whole text, as a struct.

    Words are runs of anything but ASCII white space.  `n_dup_lines` counts
    lines with a word that equal an earlier line.  `n_repeat_words` counts
    the words inside three-word windows that occur at least twice.
    """

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])

    return measure(text)


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def measure_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its group (lang, source), the counts, and the ratios that RULES name."""
    return (
        docs.select("doc_id", "lang", "source", text_measures("text").alias("m"))
        .select("doc_id", "lang", "source", "m.*")
        .withColumns(
            {
                "symbols_per_word": _ratio("n_symbols", "n_words"),
                "dup_line_share": _ratio("n_dup_lines", "n_lines"),
                "repeat_word_share": _ratio("n_repeat_words", "n_words"),
                "mean_word_length": _ratio("word_chars", "n_words"),
            }
        )
    )


def quality_sketches(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One quantile sketch per language, source and rule.

    Sketches of several loads can be stored, united and merged again
    (`kll_merge_agg_double`), so thresholds never need old documents.
    """
    return measured.groupBy("lang", "source").agg(
        F.count("*").alias("n_docs"), *(F.kll_sketch_agg_double(r.name).alias(r.name) for r in rules)
    )


def quality_thresholds(sketches: DataFrame, rules: tuple[Rule, ...] = RULES, spreads: float = 4.0) -> DataFrame:
    """Lowest and highest accepted value of each rule, per language and source.

    Every group is judged by its own documents, however few, so what is normal
    in a small source is not rejected for being rare in its language.
    """
    bounds = []
    for r in rules:
        q1, q3 = (F.kll_sketch_get_quantile_double(r.name, F.lit(q)) for q in (0.25, 0.75))
        spread = spreads * F.greatest(q3 - q1, F.lit(r.least_spread))
        bounds.append((q1 - spread if r.low else F.lit(float("-inf"))).alias(f"{r.name}_min"))
        bounds.append((q3 + spread if r.high else F.lit(float("inf"))).alias(f"{r.name}_max"))
    return sketches.select("lang", "source", *bounds)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, spreads: float = 4.0) -> DataFrame:
    """Measure every document and keep those that fit in with their language and source.

    docs needs doc_id, text, lang and source; other columns are ignored.
    Returns one row per input row: doc_id, lang, source, the counts and
    ratios, `base_failed` (under 50 words, or over half of the words inside
    repeated three-word windows) and `kept`.

    A null text counts as an empty one and fails the base rule.  Null
    languages and sources form groups of their own.  Repeated rows each get
    a row.  An empty table gives an empty result.

    Limits are fixed when this function runs.  Another run may place them a
    little differently, within the error of the sketches.
    """
    measured = stored(measure_documents(docs))
    # The sketches are random, so limits computed again could differ. Stored, they agree for every read of the result.
    limits = stored(quality_thresholds(quality_sketches(measured, rules), rules, spreads))
    limits = limits.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    fits = F.lit(True)
    for r in rules:
        fits = fits & F.col(r.name).between(F.col(f"{r.name}_min"), F.col(f"{r.name}_max"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return measured.join(limits, same_group, "left").select(
        *measured.columns, base_failed.alias("base_failed"), (~base_failed & fits).alias("kept")
    )
