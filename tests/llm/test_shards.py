from collections import Counter

from pyspark.sql import functions as F

from orderlens.llm.shards import assign_shards


def check(rows, shards):
    sizes = Counter(r.shard for r in rows)
    per = [sizes.get(s, 0) for s in range(shards)]
    assert max(per) - min(per) <= 1
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    for source, n in Counter(r.source for r in rows).items():
        held = Counter(r.shard for r in rows if r.source == source)
        assert all(abs(held.get(s, 0) - n / shards) < 2.5 for s in range(shards))


def test_every_shard_matches_the_mixture(spark, corpus):
    rows = assign_shards(corpus, 16).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in corpus.select("doc_id").collect())
    check(rows, 16)
    again = assign_shards(corpus.orderBy(F.desc("doc_id")), 16).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
    other = assign_shards(corpus, 16, seed=1).collect()
    assert {(r.doc_id, r.shard) for r in rows} != {(r.doc_id, r.shard) for r in other}


def test_odd_rows(spark, documents):
    many = documents(["t"] * 50, None).unionByName(documents(["t"] * 3, "tiny")).unionByName(documents(["t"], None))
    many = many.selectExpr("*", "1 bucket", "2 order", "3 kept", "4 slot")
    rows = assign_shards(many, 4).collect()
    assert len(rows) == 54 and {(r.bucket, r.order, r.kept) for r in rows} == {(1, 2, 3)}
    check(rows, 4)
    assert assign_shards(many.where("false"), 4).count() == 0
    check(assign_shards(documents(["t"] * 3), 16).collect(), 16)
