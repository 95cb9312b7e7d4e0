import random

import numpy as np
from tests.llm.test_packing import ODD, slow_ids

from orderlens.llm.tiers import deal_steps, fill_windows, pack_tiers


def test_every_token_once_and_no_padding():
    rng = random.Random(3)
    for lengths in [[], [1], [2048] * 3, [1500] * 9, [3], [2047, 1], *([rng.randint(1, rng.choice([9, 300, 2048])) for _ in range(n)] for n in (2, 50, 900))]:
        seen = [0] * len(lengths)
        sequences = fill_windows(lengths)
        for sequence in sequences:
            assert sum(n for _, _, n in sequence.parts) == sequence.window
            assert sequence.window.bit_count() == 1 and sequence.window <= 2048
        for piece, start, n in sorted(p for s in sequences for p in s.parts):
            assert start == seen[piece] and n > 0
            seen[piece] += n
        assert seen == lengths
        short = [s.window for s in sequences if s.window < 256]
        assert len(short) == len(set(short))


def test_documents_go_to_the_tier_that_holds_them_and_gaps_are_filled_from_shorter_ones():
    first, second = fill_windows([1500, 400, 100, 48, 900, 124])
    assert (first.window, first.parts) == (2048, [(0, 0, 1500), (1, 0, 400), (2, 0, 100), (3, 0, 48)])
    assert (second.window, second.parts) == (1024, [(4, 0, 900), (5, 0, 124)])


def test_a_gap_that_no_document_fits_takes_the_start_of_the_longest():
    first, second = fill_windows([2000, 700, 372])
    assert (first.window, first.parts) == (2048, [(0, 0, 2000), (1, 0, 48)])
    assert (second.window, second.parts) == (1024, [(1, 48, 652), (2, 0, 372)])


def test_few_documents_are_cut():
    rng = random.Random(5)
    lengths = [min(2048, int(rng.lognormvariate(5.5, 1))) + 1 for _ in range(5000)]
    lengths = [min(n, 2048) for n in lengths]
    sequences = fill_windows(lengths)
    cut = sum(len(s.parts) for s in sequences) - len(lengths)
    assert cut < 0.05 * len(lengths)


def test_steps_are_even():
    rng = random.Random(7)
    sequences = fill_windows([rng.randint(1, 2048) for _ in range(4000)])
    steps = {}
    for sequence, step in zip(sequences, deal_steps(sequences, 16384)):
        steps.setdefault(step, []).append(sequence)
    for window in {s.window for s in sequences}:
        own = [v for v in steps.values() if v[0].window == window]
        sizes = [len(v) for v in own]
        assert all(s.window == window for v in own for s in v)
        assert max(sizes) <= max(1, 16384 // window) and max(sizes) - min(sizes) <= 1
        if window == 2048:
            cost = [sum(n * n for s in v for _, _, n in s.parts) / len(v) for v in own]
            assert max(cost) < 1.2 * min(cost)


def test_sequences_give_the_documents_back(spark, corpus, documents):
    docs = corpus.select("doc_id", "text").unionByName(documents(ODD, first=10**6).select("doc_id", "text"))
    texts = docs.collect()
    expected = {r.doc_id: ids[:-1] + [1] for r, ids in zip(texts, slow_ids([r.text for r in texts]))}
    rows = pack_tiers(docs, group_bytes=1 << 20).collect()
    found, sequences, steps = {}, {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(ids)
        assert r.doc_tokens == len(expected[r.doc_id])
        found[r.doc_id] += ids
        sequences.setdefault((r.sequence_id, r.window, r.step), []).append((r.offset, r.length))
        steps.setdefault(r.step, set()).add((r.window, r.sequence_id))
    assert found == expected
    assert len({s for s, _, _ in sequences}) == len(sequences)
    for (_, window, _), parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == window
    assert all(len({w for w, _ in own}) == 1 for own in steps.values())


def test_repeats_missing_ids_and_empty_table(spark, documents):
    docs = documents(["a b c", None, ""]).unionByName(documents(["a b c"]))
    nobody = docs.withColumn("doc_id", docs.doc_id.try_cast("long") * None)
    rows = pack_tiers(docs.unionByName(nobody)).collect()
    assert sum(r.length for r in rows) == 2 * (4 + 1 + 1 + 4)
    assert pack_tiers(docs.where("false")).count() == 0
