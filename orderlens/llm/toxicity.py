"""Toxic clauses found by a weighted grammar of finite-state transducers.

A text is read word by word.  A lexicon gives each word a class: insult,
threat, target, negation, verb of saying or other.  Transducers for negation,
reported speech, targets and clauses, composed into one machine, turn the
classes into matched clauses, such as a negated insult or a threat at a
target.  Clauses carry weights learned from labelled documents, so what
counts is the matched clause and not the word alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored
from orderlens.llm.transducers import END, INSULT, NEGATION, OTHER, REPORT, TARGET, THREAT, clause_table

# Seed words of the classes that need no labels: they only matter beside an insult or a threat.
NEGATIONS = frozenset("not no never isn't aren't wasn't don't kein keine nicht nie pas jamais nunca jamás".split())
REPORTS = frozenset("said says wrote called quoted reported claimed sagte nannte schrieb dit écrit dijo llamó".split())
TARGETS = frozenset("you your you're he she they him them du dich ihr sie tu toi vous ils tú usted ellos".split())
THREATS = frozenset("kill murder shoot stab strangle töten erschießen tuer étrangler matar disparar".split())

CLAUSE_END = frozenset(".!?;:")
CLASSES = {THREAT: THREATS, TARGET: TARGETS, NEGATION: NEGATIONS, REPORT: REPORTS, END: CLAUSE_END}
WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*|[.!?;:\n]")
STEMS = (4, 5, 6)

# A clause weighs at most this share of the same clause without the modifier.
# Labels may not show it: a document can be toxic for its other clauses.
MOST = {"reported ": 0.7, "negated ": 0.5}


@lru_cache(maxsize=1)
def _machine() -> list[list[tuple[int, str]]]:
    return clause_table()


class _Classes(dict):
    """Class of each word met so far; forgets them all when there are too many."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = self.grammar._class(word)
        return found


@dataclass
class Grammar:
    """Learned insults, whole words and beginnings of words, and the weight of each pattern."""

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    weights: dict[str, float] = field(default_factory=dict)
    prior: float = 0.05

    @cached_property
    def known(self) -> _Classes:
        return _Classes(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "known"}

    def patterns(self, text: str) -> dict[str, int]:
        """How often each kind of clause occurs in the text."""
        found: dict[str, int] = {}
        machine, known = _machine(), self.known
        row = machine[0]
        for word in WORD.findall(text.lower()):
            following, clause = row[known[word]]
            row = machine[following]
            if clause:
                found[clause] = found.get(clause, 0) + 1
        if last := row[END][1]:
            found[last] = found.get(last, 0) + 1
        return found

    def _class(self, word: str) -> int:
        if word in self.words or any(word[:n] in self.stems for n in STEMS):
            return INSULT
        return next((symbol for symbol, words in CLASSES.items() if word in words), OTHER)

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic: one minus the chance that each matched clause is harmless."""
        harmless = 1 - self.prior
        for name, times in self.patterns(text or "").items():
            harmless *= (1 - self._weight(name)) ** times
        return 1 - harmless

    def _weight(self, clause: str) -> float:
        """Learned weight, bounded for reported and negated clauses.

        A clause not seen in training takes the mean of those with the same core.
        """
        core = "insult" if "insult" in clause else "threat"
        alike = [weight for name, weight in self.weights.items() if core in name]
        weight = self.weights.get(clause, sum(alike) / len(alike) if alike else self.prior)
        for modifier, most in MOST.items():
            if clause.startswith(modifier):
                return min(weight, most * self._weight(clause.removeprefix(modifier)))
        return weight


def _stems(word: Column) -> Column:
    """The word with a final space, and its beginnings without one."""
    starts = [F.when(F.length(word) >= n, F.substring(word, 1, n)) for n in STEMS]
    return F.array_compact(F.array(F.concat(word, F.lit(" ")), *starts))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))


def _lexicon(rows: DataFrame, least_docs: int, least_share: float) -> list[str]:
    """Words and beginnings of words that mark toxic documents, wherever they stand.

    Copies of one toxic document share all their words, so a term also needs
    `least_docs` different words before it.
    """
    distinct = F.array_distinct(F.flatten(F.transform(F.array_distinct(_words("text")), _stems)))
    terms = (
        rows.select("toxic", F.explode(distinct).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
        .where((F.col("bad") >= least_docs) & (F.col("bad") >= least_share * F.col("all")))
        .select("term")
    )
    words = rows.where("toxic = 1").select(_words("text").alias("words"))
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i - 1).alias("before")))
    return [
        r.term
        for r in words.select(F.explode(pairs).alias("pair"))
        .select(F.explode(_stems(F.col("pair.word"))).alias("term"), "pair.before")
        .join(terms, "term")
        .groupBy("term")
        .agg(F.count_distinct("before").alias("contexts"))
        .where(F.col("contexts") >= least_docs)
        .collect()
    ]


def learn_grammar(
    labelled: DataFrame, most_rows: int = 20_000, least_docs: int = 5, least_share: float = 0.9
) -> Grammar:
    """Learn insults and pattern weights from rows (doc_id, text, toxic).

    Training reads about `most_rows` rows, chosen by a hash of doc_id; fewer
    rows are all read.  A word, or a beginning of words, is an insult if it
    occurs in `least_docs` toxic documents and in one of 200 of them at
    least, and if `least_share` of all documents with it are toxic.  That
    also bounds the lexicon that comes to the driver.  A pattern's weight is
    the share of toxic documents among those that show it.

    Rows without text or label are left out.  With no toxic row the grammar
    only knows threats.
    """
    usable = labelled.where("toxic IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, most_rows / max(1, usable.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(share * (1 << 32))
    rows = stored(usable.where(chosen).select("text", (F.col("toxic") == 1).cast("int").alias("toxic")))
    toxic = rows.where("toxic = 1").count()
    terms = _lexicon(rows, max(least_docs, toxic // 200), least_share)
    grammar = Grammar(
        frozenset(t[:-1] for t in terms if t.endswith(" ")), frozenset(t for t in terms if not t.endswith(" "))
    )

    @F.pandas_udf("array<string>")
    def patterns(text: pd.Series) -> pd.Series:
        return pd.Series([list(grammar.patterns(t)) or [""] for t in text])

    counts = (
        rows.select("toxic", F.explode(patterns("text")).alias("name"))
        .groupBy("name")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
        .collect()
    )
    grammar.weights = {r.name: (r.bad + 0.5) / (r["all"] + 1) for r in counts}
    grammar.prior = min(grammar.weights.pop("", grammar.prior), 0.2)
    return grammar


def toxicity(text: Column | str, grammar: Grammar) -> Column:
    """Score between 0 and 1 of a text column; null and empty texts get the grammar's prior."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return score(text)
