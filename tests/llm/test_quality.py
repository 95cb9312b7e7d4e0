import re
from collections import Counter

from orderlens.llm.quality import judge_quality, measure_documents, quality_sketches, quality_thresholds

WORD = r"[^\x20\x09-\x0D]+"


def slow_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(inside),
    )


def test_measures_match_a_slow_count(spark, documents, corpus):
    odd = [None, "", " \t\n", "a b c a b c", "x\n\nx\r\nx", "nb sp ünï \x1c#|", "w " * 70_000, "l\n" * 9]
    for docs in (documents(odd), corpus):
        texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        rows = measure_documents(docs).collect()
        assert len(rows) == len(texts)
        for r in rows:
            got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            text = texts[r.doc_id]
            if text and len(text) > 100_000:
                assert got == (70_000, 70_000, 0, 0, 70_000)
            else:
                assert got == slow_measures(text)


def prose(i, extra=""):
    return " ".join(f"w{(i * 7919 + k * k * 31) % 9973}{extra}" for k in range(120))


def test_thresholds_follow_the_group(spark, documents):
    # Source b writes a symbol after every word; there it is normal, in source a it is not.
    a = documents([prose(i) for i in range(300)] + [prose(999, "$")], "a")
    b = documents([prose(i, "$") for i in range(300)], "b", first=1000)
    kept = {r.doc_id: r.kept for r in judge_quality(a.unionByName(b)).collect()}
    assert not kept.pop(300)
    assert len(kept) == 600 and all(kept.values())


def test_a_small_source_has_its_own_thresholds(spark, documents):
    a = documents([prose(i) for i in range(300)], "a")
    for n in (1, 40, 199):
        b = documents([prose(i, "$") for i in range(n)], "b", first=1000)
        assert judge_quality(a.unionByName(b)).where("kept").count() == 300 + n


def test_base_rule_and_odd_groups(spark, documents):
    short, loops = "only four words here", "again and again " * 40
    docs = documents([short, loops, None, prose(1)]).selectExpr("doc_id", "text", "null lang", "null source", "1 kept")
    docs = docs.withColumns({c: docs[c].cast("string") for c in ("lang", "source")})
    rows = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(docs).collect()}
    assert rows == {0: (True, False), 1: (True, False), 2: (True, False), 3: (False, True)}
    assert judge_quality(docs.where("false")).count() == 0


def test_sketches_approximate_exact_quantiles(spark, corpus):
    measured = measure_documents(corpus).cache()
    limits = quality_thresholds(quality_sketches(measured)).collect()
    exact = measured.toPandas().groupby(["lang", "source"])["mean_word_length"]
    assert len(limits) == len(exact)
    for r in limits:
        values = exact.get_group((r.lang, r.source))
        if len(values) < 100:
            continue
        q1, q3 = values.quantile(0.2), values.quantile(0.8)
        assert r.mean_word_length_max <= q3 + 4 * max(q3 - q1, 0.5)
        assert r.mean_word_length_min >= q1 - 4 * max(q3 - q1, 0.5)
