"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index.

Fingerprints that differ in few bits are found in two steps.  Equal bits
first: of `max_bits + 1` blocks of the fingerprint, two linked fingerprints
share at least one block, so only fingerprints with a common block meet.
Then each such group is sorted by Gray rank, where neighbours share most
bits, and folded into a tree whose upper nodes hold the bits that all codes
below agree on.  A pair of nodes whose agreed bits already differ too much
drops every pair below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.storage import stored

FANOUT = 8
PAIRS_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint: a bit is 1 if more than half of the shingles' hashes have it.

    Shingles are runs of words in ASCII lower case, repeats included; a
    shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every document."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in text], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the sequence in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Unite the sets of the pairs (i, j); each element's label is the first element of its set."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _tree(codes: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of nodes, leaves first: the bits all codes below share, which bits those are, first child."""
    pattern, shared, first = codes, np.full(len(codes), ~np.uint64(0)), np.arange(len(codes) + 1)
    levels = [(pattern, shared, first)]
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        place = np.arange(len(group)) - np.repeat(begins, np.diff(np.r_[begins, len(group)]))
        first = np.flatnonzero(place % FANOUT == 0)
        low = np.bitwise_and.reduceat(pattern, first)
        high = np.bitwise_or.reduceat(pattern | ~shared, first)
        common = np.bitwise_and.reduceat(shared, first)
        pattern, shared, group = low, common & ~(low ^ high), group[first]
        levels.append((pattern, shared, np.r_[first, len(place)]))
    return levels


def link_groups(codes: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """Label codes within their groups so that codes `max_bits` or fewer bits apart share a label.

    codes of a group lie together in Gray order.  Nodes of the tree are
    compared from the top down, a bounded number of pairs at once.
    """
    levels = _tree(codes, group)
    label = np.arange(len(codes))
    tops = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, tops[i : i + PAIRS_AT_ONCE], tops[i : i + PAIRS_AT_ONCE]) for i in range(0, len(tops), PAIRS_AT_ONCE)]
    while todo:
        depth, a, b = todo.pop()
        if depth == 0:
            label = _merge(label, a, b)
            continue
        first = levels[depth][2]
        wide = first[b + 1] - first[b]
        count = (first[a + 1] - first[a]) * wide
        of = np.repeat(np.arange(len(a)), count)
        k = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        left, right = first[a][of] + k // wide[of], first[b][of] + k % wide[of]
        pattern, shared, _ = levels[depth - 1]
        near = np.bitwise_count((pattern[left] ^ pattern[right]) & shared[left] & shared[right]) <= max_bits
        near &= (left < right) if depth == 1 else (left <= right)
        left, right = left[near], right[near]
        step = PAIRS_AT_ONCE // (FANOUT * FANOUT) if depth > 1 else PAIRS_AT_ONCE
        todo += [(depth - 1, left[i : i + step], right[i : i + step]) for i in range(0, len(left), step)]
    return label


def _blocks(mask: int, parts: int) -> list[int]:
    """`mask` together with each of `parts` nearly equal blocks of the bits it leaves free, as signed longs."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    finer = (mask % (1 << 64) | sum(1 << int(bit) for bit in block) for block in np.array_split(free, parts))
    return [m - (1 << 64) if m >> 63 else m for m in finer]


def _meet(codes: DataFrame, masks: list[int], parts: int) -> DataFrame:
    """Each row once for every finer mask of its own (one of `masks`), with the code's bits under it."""
    finer = F.create_map(
        *(x for m in masks for x in (F.lit(m).cast("long"), F.array(*map(F.lit, _blocks(m, parts))).cast("array<long>")))
    )
    return (
        codes.withColumn("mask", F.explode(finer[F.col("mask")]))
        .withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .select("mask", "bits", "fingerprint", "doc_id")
    )


def near_links(codes: DataFrame, max_bits: int = 3, largest_group: int = 50_000) -> DataFrame:
    """Links (a, b) of doc_ids that connect all fingerprints `max_bits` or fewer bits apart.

    codes holds distinct fingerprints with one doc_id each.  The links span
    each cluster instead of listing all of its pairs.  A group of
    fingerprints with a common block that outgrows `largest_group` is split
    by further blocks of its remaining bits, which loses no link.  Fewer than
    50,000 codes lie within 3 bits of one code, so a group beyond that always
    has codes that splitting takes apart.
    """
    ready, rows = [], _meet(codes.withColumn("mask", F.lit(0).cast("long")), [0], max_bits + 1)
    while True:
        large = rows.groupBy("mask", "bits").count().where(F.col("count") > largest_group).drop("count")
        masks = [r.mask for r in large.select("mask").distinct().collect()]  # a few fixed patterns
        if not masks:
            break
        ready.append(rows.join(large, ["mask", "bits"], "left_anti"))
        rows = stored(_meet(rows.join(large, ["mask", "bits"], "left_semi"), masks, max_bits + 1))
    for done in ready:
        rows = rows.unionByName(done)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def search(mask, bits, code, doc) -> pa.RecordBatch:
            group = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])]) if len(mask) else mask
            code = code.view(np.uint64)
            order = np.lexsort((gray_rank(code), group))
            label = link_groups(code[order], group, max_bits)
            doc, linked = doc[order], label != np.arange(len(label))
            return pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[label[linked]])], names=["a", "b"])

        for batch in batches:
            new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            rows = [np.concatenate(x) for x in zip(kept, new)] if kept else new
            if not len(rows[0]):
                continue
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            kept = [x[cut:] for x in rows]
            if cut:
                yield search(*(x[:cut] for x in rows))
        if kept:
            yield search(*kept)

    return rows.repartition("mask", "bits").sortWithinPartitions("mask", "bits").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents link when their fingerprints differ in `max_bits` or fewer
    bits; component_id is the smallest doc_id that links reach.  docs needs
    doc_id and text; other columns are ignored.

    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows each get a row, and an empty table gives an empty result.
    Rows without a doc_id are left out, since nothing could name them.
    """
    prints = stored(fingerprints(docs.where("doc_id IS NOT NULL"), shingle))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(near_links(first, max_bits))
    named = first.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays.

    Rows that repeat both doc_id and text count as one document.  Rows without
    a doc_id take part too, and stay if their group has no row with one.  All
    null and empty texts are near copies of each other.  Columns pass through
    as they are, and an empty table gives an empty result.
    """
    # In place of a missing doc_id: a number from the text, in the upper half of all positive ones.
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    key = F.coalesce(F.col("doc_id").cast("long"), made)
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, max_bits)
    firsts = groups.where("component_id = doc_id").groupBy(F.col("doc_id").alias("first_id")).count()
    once, repeated = (
        docs.join(part, key == part["first_id"], "left_semi") for part in (firsts.where("count = 1"), firsts.where("count > 1"))
    )
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
