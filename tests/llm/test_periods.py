import random

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.periods import collapse, collapse_repeats, find_runs


def slow_runs(words, least_length=6, least_exponent=4):
    """Tries every period at every start."""
    found = []
    for q in range(1, len(words) // least_exponent + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            smallest = all(any(stretch[i] != stretch[i - p] for i in range(p, len(stretch))) for p in range(1, q))
            if end - start >= max(least_length, least_exponent * q) and smallest:
                found.append((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.sampled_from([(6, 4), (2, 2), (9, 3), (1, 4)]))
def test_runs_of_two_words_match_a_slow_search(words, least):
    assert find_runs(words, *least) == slow_runs(words, *least)


def test_planted_runs_match_a_slow_search():
    rng = random.Random(11)
    for _ in range(300):
        words = []
        for _ in range(rng.randint(1, 6)):
            part = [rng.choice("abcde") for _ in range(rng.randint(1, 9))]
            words += (part * rng.randint(1, 8))[: rng.randint(1, 60)]
        assert find_runs(words) == slow_runs(words)


def test_collapse_keeps_the_first_period():
    words = "so we go go go go go go home and then and then and then and then and th".split()
    runs = find_runs(words)
    assert runs == [(2, 6, 1), (9, 9, 2)]
    assert collapse(words, runs) == "so we go home and then th"


def test_long_texts():
    words = ["buy", "now", "cheap"] * 100_000
    assert find_runs(words) == [(0, 300_000, 3)]
    assert find_runs(["spam"] * 300_000 + ["x"]) == [(0, 300_000, 1)]


def test_odd_documents(spark, documents):
    texts = [None, "", " \n\x0b", "a", "a a\ta\na a a", "x\xa0y " * 7, "one two three", "x y " * 7]
    rows = collapse_repeats(documents(texts).unionByName(documents(texts[4:5], first=4))).collect()
    found = sorted((r.doc_id, r.collapsed, [tuple(run) for run in r.runs]) for r in rows)
    assert found == sorted(
        [
            (0, "", []),
            (1, "", []),
            (2, "", []),
            (3, "a", []),
            (4, "a", [(0, 6, 1)]),
            (4, "a", [(0, 6, 1)]),
            (5, "x\xa0y", [(0, 7, 1)]),
            (6, "one two three", []),
            (7, "x y", [(0, 14, 2)]),
        ]
    )
    assert collapse_repeats(documents(texts).where("false")).count() == 0
