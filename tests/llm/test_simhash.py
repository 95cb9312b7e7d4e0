import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.simhash import gray_rank, near_duplicates, near_links, one_per_group, simhash


def slow_simhash(text, n=3):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + n] for i in range(len(words) - n + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def slow_components(codes, max_bits):
    """codes: node -> fingerprint."""
    label = {n: n for n in codes}
    nodes, values = np.array(sorted(codes)), np.array([codes[n] for n in sorted(codes)], dtype=np.uint64)
    changed = True
    while changed:
        changed = False
        for n, v in zip(nodes, values):
            near = nodes[np.bitwise_count(values ^ v) <= max_bits]
            least = min(label[m] for m in near)
            for m in near:
                changed |= label[m] != least
                label[m] = least
    return label


def test_hash_of_a_shingle_is_the_one_of_spark(spark):
    row = spark.sql("select xxhash64('ab cd éf') h").first()
    assert row.h % (1 << 64) == xxhash.xxh64_intdigest("ab cd éf".encode(), 42)


def test_neighbours_in_gray_order_differ_by_one_bit():
    codes = np.arange(1 << 10, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


def test_near_duplicates_match_all_pairs(spark, corpus, documents):
    odd = documents([None, "", "one", "One", "two words", "a b c a b c a b c", "x " * 50_000], first=10**6)
    docs = corpus.select("doc_id", "text").unionByName(odd.select("doc_id", "text"))
    codes = {r.doc_id: slow_simhash(r.text) for r in docs.collect()}
    expected = slow_components(codes, 3)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {n: f"{c:016x}" for n, c in codes.items()}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert one_per_group(docs).count() == len(set(expected.values()))


def test_links_lose_nothing_when_groups_are_split(spark):
    rng = random.Random(3)
    codes = set()
    for _ in range(40):  # made-up clusters: chains of codes few bits apart, and lone codes
        code = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 60])):
            codes.add(code)
            for _ in range(rng.randint(1, 5)):
                code ^= 1 << rng.randrange(64)
    # Codes that agree in their first 16 bits outgrow a group.
    codes |= {0xABCD << 48 | rng.getrandbits(48) for _ in range(1500)}
    codes = dict(enumerate(sorted(codes)))
    rows = [(c - (1 << 64) if c >> 63 else c, n) for n, c in codes.items()]
    frame = spark.createDataFrame(rows, "fingerprint long, doc_id long")
    expected = slow_components(codes, 3)
    for largest in (50_000, 400):
        links = connected_components(near_links(frame, 3, largest)).collect()
        found = dict.fromkeys(codes) | {r.node: r.component for r in links}
        assert {n: n if c is None else c for n, c in found.items()} == expected


def test_components_of_a_long_chain_a_star_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1300)]
    odd = [(5, 5), (None, 3), (7, 8), (8, 7), (7, 8)]
    rows = connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 401)} | {i: 1000 for i in range(1000, 1300)} | {7: 7, 8: 7}
    assert len(rows) == len(expected) and {r.node: r.component for r in rows} == expected


def test_empty_table(spark, documents):
    empty = documents(["a"]).where(F.lit(False))
    assert near_duplicates(empty).count() == 0 and one_per_group(empty).count() == 0


def test_fingerprint_without_words_is_zero():
    assert simhash(None) == simhash(" \n") == 0


def test_repeated_rows_leave_one_document(spark):
    # Made-up texts: a document stored twice, its copy under another id, and an unrelated one.
    text = "the quick brown fox jumps over the lazy dog near the river bank"
    rows = [(7, text), (7, text), (9, text), (8, "completely different words about trains and stations in winter")]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [7, 8]


def test_rows_without_an_id_stay_unless_they_are_copies(spark):
    # Made-up texts, two of them twice.
    fox = "the quick brown fox jumps over the lazy dog near the river bank"
    trains = "completely different words about trains and stations in winter"
    rows = [(7, fox), (None, fox), (None, trains), (None, trains), (None, "a third text that tells of ships and harbours in spring")]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(7, fox), (0, trains), (0, rows[-1][1])])
