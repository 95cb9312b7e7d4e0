from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.queries import TOXIC_FROM, toxicity_scores
from orderlens.llm.toxicity import Grammar, learn_grammar, toxicity


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    bad = [r.score for r in rows if r.toxic == 1]
    good = [r.score for r in rows if r.toxic == 0]
    assert len(bad) > 50
    assert sum(s >= TOXIC_FROM for s in bad) >= 0.85 * len(bad)
    assert sum(s >= TOXIC_FROM for s in good) <= 0.01 * len(good)


# Made-up sentences: "blarg" is an insult here, and reporting it is harmless.
TOXIC = "{0} walks home and {1} blarg you {2}"
REPORTED = "{0} wrote that blarg is a word and {1} went on to {2}"
CLEAN = "{0} walks home and {1} reads {2}"


def build(spark, templates):
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    rows = []
    for i in range(300):
        text, toxic = templates[i % len(templates)]
        rows.append((i, text.format(*(words[(i * k) % len(words)] for k in (7, 11, 13))), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_clause_counts_more_than_the_word(spark):
    grammar = learn_grammar(build(spark, [(TOXIC, 1), (TOXIC, 1), (TOXIC, 1), (CLEAN, 0)]))
    assert "blarg" in grammar.words
    told = learn_grammar(build(spark, [(TOXIC, 1)] * 3 + [(CLEAN, 0)] + [(REPORTED, 0)]), least_share=0.6)
    assert told.score("so you blarg there") > 0.9 > 0.3 > told.score("someone wrote that blarg is meant")
    assert grammar.score("you blarg. fine") == grammar.score("you BLARG! fine")


def test_odd_rows(spark, documents):
    labelled = build(spark, [(TOXIC, 1), (CLEAN, 0)])
    odd = spark.createDataFrame([(None, "x", 1), (900, None, 1), (901, "y", None), (901, "y", None)], labelled.schema)
    grammar = learn_grammar(labelled.unionByName(odd))
    scores = documents([None, "", "blarg " * 50_000, "calm"]).select("doc_id", toxicity("text", grammar).alias("s"))
    none, empty, many, calm = (r.s for r in scores.orderBy("doc_id").collect())
    assert none == empty == calm < 0.3 and 0.9 < many <= 1
    assert learn_grammar(labelled.where("false")) == Grammar()


# Made-up words of each class; "blarg" is the insult.
SAMPLE = ["blarg", "kill", "you", "not", "said", "so", ".", "them", "never"]


def slow_clauses(words):
    """Looks around every insult and threat on its own."""
    found, start = Counter(), 0
    for end in [i for i, w in enumerate(words) if w == "."] + [len(words)]:
        clause = words[start:end]
        start = end + 1
        cores = [i for i, w in enumerate(clause) if w in ("blarg", "kill")]
        for i, following in zip(cores, [*cores[1:], len(clause)]):
            name = "insult" if clause[i] == "blarg" else "threat"
            if {"not", "never"} & set(clause[max(0, i - 4) : i]):
                name = "negated " + name
            if "said" in clause[:following]:
                name = "reported " + name
            if {"you", "them"} & set(clause[max(0, i - 4) : i] + clause[i + 1 : min(following, i + 5)]):
                name += " at target"
            found[name] += 1
    return found


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(SAMPLE), max_size=25))
def test_composed_transducers_match_a_slow_search(words):
    assert Grammar(words=frozenset(["blarg"])).patterns(" ".join(words)) == slow_clauses(words)


def test_negated_and_reported_insults_weigh_less(spark):
    grammar = learn_grammar(build(spark, [(TOXIC, 1), (TOXIC, 1), (TOXIC, 1), (CLEAN, 0)]))
    direct = grammar.score("you are a blarg")
    for milder in ("you are not a blarg", "someone said you are a blarg", "you are a blarg, he said"):
        assert grammar.score(milder) < 0.75 * direct
    assert grammar.score("you are a blarg not a friend") == direct  # the negation comes after it
    assert grammar.score("you blarg. " * 2) > direct
