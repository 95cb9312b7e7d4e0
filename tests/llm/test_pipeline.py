import corpus_pipeline
from orderlens.llm import queries
from orderlens.llm.tokens import WordEncoder, vocabulary_path


def test_stages_hand_on_documents(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    docs = queries.read(spark, folder, "documents")
    before, schema = docs.count(), docs.schema
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.schema == schema
        after = docs.count()
        assert after == before if name == "private_data" else 0.5 * before < after < before
        before = after
    encoder, found = WordEncoder(vocabulary_path()), {}
    for r in corpus_pipeline.pack_sequences(spark, docs, folder).orderBy("doc_id", "start").collect():
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
    assert found == {r.doc_id: encoder.encode(r.text) + bytes(4) for r in docs.collect()}


def test_odd_documents_pass_all_stages(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    # Made-up texts, and a column whose name needs quotes.
    texts = [(1, None), (2, ""), (3, "so it goes on"), (3, "so it goes on"), (None, "a lone text"), (4, "word " * 30_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, `a.b` string")
    for part, kept in ((docs, [None, 1, 3, 4]), (docs.where("false"), [])):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            part = stage(spark, part, folder)
            assert part.columns == docs.columns
        assert sorted((r.doc_id for r in part.collect()), key=str) == sorted(kept, key=str)
        assert corpus_pipeline.pack_sequences(spark, part, folder).agg({"length": "sum"}).first()[0] == (30_000 + 4 + 3 + 4 if kept else None)
