import re
import unicodedata

import numpy as np

from orderlens.llm.contamination import find_leaks, run_hashes, without_leaks


def slow_words(text):
    return re.findall(r"\w+", "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower()))


def slow_shingles(text, n):
    words = slow_words(text)
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set(), n


def slow_leaks(docs, items):
    found = set()
    for item_id, item in items:
        wanted, n = slow_shingles(item, 5)
        for doc_id, text in docs:
            words = slow_words(text)
            own = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
            if wanted and len(wanted & own) >= 0.8 * len(wanted):
                found.add((doc_id, item_id))
    return found


def test_leaks_match_all_pairs(spark, corpus, data_root):
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    expected = slow_leaks(corpus.select("doc_id", "text").collect(), benchmark.select("item_id", "text").collect())
    assert expected
    assert {(r.doc_id, r.item_id) for r in find_leaks(corpus, benchmark).collect()} == expected
    clean = without_leaks(corpus, benchmark)
    assert clean.columns == corpus.columns
    assert clean.count() == corpus.count() - len({d for d, _ in expected})


def test_partial_short_and_odd_items(spark, documents):
    item = " ".join(f"word{i}" for i in range(30))  # 26 shingles
    nearly = item.replace("word14 ", "other ")  # 21 of 26 left
    half = " ".join(item.split()[:20])  # 16 of 26
    filler = " ".join(f"fill{i}" for i in range(60_000))
    texts = [f"{filler} {item.upper()}! {filler}", f"start {nearly}", half, None, "", "so Short, indeed", "so short"]
    items = [(1, item), (2, "so short indeed"), (3, None), (4, " ... "), (1, item)]
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 doc_id", "2 leaks")
    found = [(r.doc_id, r.item_id) for r in find_leaks(documents(texts), benchmark).collect()]
    assert sorted(found) == [(0, 1), (0, 1), (1, 1), (1, 1), (5, 2)]
    kept = without_leaks(documents(texts).selectExpr("*", "'own' leaks", "'own' doc"), benchmark)
    assert [(r.doc_id, r.leaks, r.doc) for r in kept.orderBy("doc_id").collect()] == [(i, "own", "own") for i in (2, 3, 4, 6)]
    assert find_leaks(documents(texts), benchmark.where("false")).count() == 0


def test_items_beside_other_punctuation_and_without_spaces(spark, documents):
    item = "ten plain words that stand directly inside a curly quote"
    chinese, japanese = "北京的秋天比上海冷得多", "東京の冬は大阪より少し寒いです"
    texts = [f"he said “{item}”—twice", item.replace(" ", "\u00a0"), f"我们都知道{chinese}，所以要多穿衣服。", f"「{japanese}」と言った", "北京的天"]
    benchmark = spark.createDataFrame([(1, item), (2, chinese), (3, japanese)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(texts), benchmark).collect()}
    assert found == {(0, 1), (1, 1), (2, 2), (3, 3)}


def test_runs_stay_inside_their_text_and_hash_alike():
    texts = ["a b c d e f", "", "x", "zz A b C d E f"]
    ((_, runs, owner),) = run_hashes(texts, [5])
    assert owner.tolist() == [0, 0, 3, 3, 3]
    assert np.array_equal(runs[:2], runs[3:])
