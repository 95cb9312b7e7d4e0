from contextlib import contextmanager

import numpy as np

from orderlens.llm.separators import count_document_tokens, write_token_files
from orderlens.llm.tokens import WordEncoder, vocabulary_path

END = 49407
RANGE_BYTES, OPEN_COST = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def settings(spark, values):
    old = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


def slow_counts(tokens, end):
    out, start = [], 0
    for i, t in enumerate(tokens):
        if t == end:
            out.append((start, i - start, True))
            start = i + 1
    return out + ([(start, len(tokens) - start, False)] if start < len(tokens) else [])


def test_blocks_are_stitched(spark, tmp_path):
    rng = np.random.default_rng(5)
    files = {
        "random": rng.choice([1, 2, 3, END], 997, p=[0.3, 0.3, 0.3, 0.1]),
        "one_long": np.r_[np.ones(500), END],
        "cut_off": np.r_[END, END, np.ones(300)],
        "no_end": np.ones(64),
        "full_block": np.r_[np.ones(15), END, np.ones(15), END],
        "empty": np.array([]),
        "like_a_byte_order_mark": np.r_[48111, 447, 5, END, 6, END],
        "across_two_ids": np.r_[0xFF00, 0x00C0, 1, END, 0xFF01, 0xC0],
    }
    for end in (END, 0, 0x0101):
        expected = {name: slow_counts(np.where(tokens == END, end, tokens), end) for name, tokens in files.items()}
        folder = tmp_path / str(end)
        folder.mkdir()
        for name, tokens in files.items():
            np.where(tokens == END, end, tokens).astype("<u2").tofile(folder / name)
        for range_bytes, rows in ((61, 10_000), (500, 3), (1 << 27, 10_000)):
            with settings(spark, {RANGE_BYTES: range_bytes, OPEN_COST: 0, BATCH_ROWS: rows}):
                found = {name: [] for name in files}
                for r in count_document_tokens(spark, str(folder), end).orderBy("file", "document").collect():
                    own = found[r.file.rsplit("/", 1)[1]]
                    assert r.document == len(own)
                    own.append((r.start, r.n_tokens, r.complete))
            assert found == expected


def test_written_files_hold_every_document(spark, corpus, documents, tmp_path):
    docs = corpus.select("text").unionByName(documents([None, "", "a\nb"]).select("text")).coalesce(1)
    write_token_files(docs, str(tmp_path / "ids"), vocabulary_path(), END)
    encoder = WordEncoder(vocabulary_path())
    expected = [len(encoder.encode(r.text)) // 4 for r in docs.collect()]
    rows = count_document_tokens(spark, str(tmp_path / "ids"), END).orderBy("file", "document").collect()
    assert [r.n_tokens for r in rows] == expected and all(r.complete for r in rows)
