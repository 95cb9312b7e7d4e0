import zlib

import numpy as np
from tokenizers import Tokenizer

from orderlens.llm.packing import Capacity, best_fit, pack, pack_documents, token_pieces
from orderlens.llm.tokens import WordEncoder, vocabulary_path

ODD = [None, "", " \n", "Don't STOP—it's 12½ ﬁne ÅÅ İstanbul ΣΑΣ", "x y\x1cz é", "word " * 5000, "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|> <|endoftext", "日本語 текст 🙂"]


def slow_ids(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def check_sequences(rows, longest):
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= longest
    return len(places)


def test_word_encoder_gives_the_tokenizer_s_ids(corpus):
    texts = [*ODD, *(r.text for r in corpus.limit(300).collect())]
    encoder = WordEncoder(vocabulary_path(), most_words=1000)
    for text, ids in zip(texts, slow_ids(texts)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids[:-1]


def test_packed_pieces_give_the_documents_back(spark, corpus, documents):
    docs = corpus.select("doc_id", "text").unionByName(documents(ODD, first=10**6).select("doc_id", "text"))
    texts = docs.collect()
    expected = dict(zip((r.doc_id for r in texts), slow_ids([r.text for r in texts])))
    rows = pack(token_pieces(docs, vocabulary_path()), len(texts)).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, []))
        assert r.length == len(r.ids) // 4 and (r.length == 2048 or r.start + r.length == len(expected[r.doc_id]))
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == expected
    used = check_sequences(rows, 2048)
    assert used <= 1.03 * sum(map(len, expected.values())) / 2048 + 1
    packed = {(r.doc_id, r.piece): r.ids_crc32 for r in pack_documents(docs).collect()}
    assert packed == {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in rows}


def test_small_groups_repeats_and_empty_table(spark, documents):
    docs = documents(["a b c"] * 40).unionByName(documents(["a b c"] * 40))
    rows = pack(token_pieces(docs, vocabulary_path()), 80, group_size=10).collect()
    assert len(rows) == 80
    check_sequences(rows, 2048)
    assert pack_documents(docs.where("false")).count() == 0


def test_every_capacity_holds():
    lengths = np.random.default_rng(1).integers(1, 900, 3000)
    capacity = Capacity(tokens=1000, documents=3, attention=600_000, weights=(1, 0.3, 0.3))
    lengths = lengths[lengths**2 <= capacity.attention]
    sequence, offset = best_fit(lengths, capacity)
    for s in set(sequence.tolist()):
        own = lengths[sequence == s]
        assert own.sum() <= 1000 and len(own) <= 3 and (own**2).sum() <= 600_000
        assert sorted(offset[sequence == s]) == np.r_[0, np.cumsum(own[np.argsort(offset[sequence == s])])[:-1]].tolist()
