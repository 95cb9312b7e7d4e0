"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Scores are computed block against block.  Each block keeps, for every
anchor, only rows that can still be part of the result, so few pairs travel.
These are shuffled by anchor and sorted by falling score within it.  One pass
over the sorted pairs gives the result: a positive opens a window of scores,
and the negatives that follow fall into the open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

ANCHORS_AT_ONCE = 64
PAIR = pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("other_id", pa.int64())])
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_rows(rows: DataFrame) -> DataFrame:
    """One row per id with a label and a vector of finite numbers; see mine_hard_negatives."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    cast = rows.select(F.col("id").cast("long"), F.col("label").cast("string"), F.col("vector").cast("array<double>"))
    whole = cast.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def whole_vectors(column: pa.ChunkedArray, width: int, levels: int) -> np.ndarray:
    """The vectors as rows of whole numbers floor(levels * x); short ones end in zeros."""
    vectors = column.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = np.floor(levels * vectors.flatten().to_numpy())
    return matrix


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact as long as they fit 64 bits."""
    if not len(rows) or not len(anchors):
        return np.zeros((len(anchors), len(rows)), dtype=np.int64)
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1] < 2**53:
        return (anchors @ rows.T).astype(np.int64)  # no sum can lose a digit
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def first_by_score(score: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, highest first; ties by place."""
    if len(score) > n:
        near = np.flatnonzero(score >= np.partition(score, -n)[-n])
        return near[np.argsort(-score[near], kind="stable")][:n]
    return np.argsort(-score, kind="stable")


def first_in_windows(score: np.ndarray, low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores of each window from low to high; ties by place."""
    near = np.flatnonzero((score >= low.min()) & (score <= high.max()))
    near = near[np.argsort(-score[near], kind="stable")]
    falling = -score[near]
    begins, ends = np.searchsorted(falling, -high), np.searchsorted(falling, -low, side="right")
    return near[np.unique(np.concatenate([np.arange(b, min(b + n, e)) for b, e in zip(begins, ends)]))]


def score_blocks(anchors: DataFrame, rows: DataFrame, keep, width: int, levels: int, block_rows: int, n_rows: int) -> DataFrame:
    """(anchor_id, score, other_id) for the pairs that `keep` chooses in each pair of blocks.

    Every block of anchors meets every block of rows in a task of its own.
    `keep` gets an anchor's row, its scores and the block's labels, ordered
    by id, and returns places.
    """
    row_blocks = max(-(-n_rows // block_rows), min(16, -(-n_rows // 4096)), 1)
    anchor_blocks = max(-(-anchors.count() // block_rows), 1)

    def place(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = anchors.withColumn("a", place(anchor_blocks)).withColumn("r", every(row_blocks))
    placed = rows.withColumn("r", place(row_blocks)).withColumn("a", every(anchor_blocks))
    # Both sides come from one table; new names tell their columns apart.
    right = placed.select("a", "r", *[F.col(c).alias(f"other_{c}") for c in ("id", "label", "vector")])

    def pairs(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        row_block = row_block.sort_by("other_id")
        others, labels = row_block["other_id"].to_numpy(), row_block["other_label"].to_numpy()
        vectors = whole_vectors(row_block["other_vector"], width, levels)
        found = []
        for at in range(0, len(anchor_block), ANCHORS_AT_ONCE):
            part = anchor_block.slice(at, ANCHORS_AT_ONCE)
            for anchor, score in zip(part.drop_columns("vector").to_pylist(), scores(whole_vectors(part["vector"], width, levels), vectors)):
                kept = keep(anchor, score, others, labels)
                found.append((np.full(len(kept), anchor["id"]), score[kept], others[kept]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], schema=PAIR)

    blocks = left.groupBy("a", "r").cogroup(right.groupBy("a", "r"))
    return blocks.applyInArrow(pairs, "anchor_id long, score long, other_id long")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    levels: int = 256,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """For each anchor and each of its nearest positives, the best negatives in the window below it.

    rows has id, label and vector; other columns are ignored.  Anchors are
    the rows for which `is_anchor`, a condition on id, holds.  A score is the
    inner product of the vectors, with each component x first turned into
    floor(levels * x), so that it is whole and the same on every machine.

    An anchor's positives are its `positives` best other rows of the same
    label.  A negative has another label and scores between window[0] and
    window[1] percent of the positive; the best `negatives` of them are
    returned.  Equal scores go by smaller id.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Positives without such a negative give no row.

    Rows without an id, a label or a vector, or with a missing or non-finite
    component, take no part.  Of several rows with one id, the one with the
    least label, then vector, does.  Short vectors count as if they ended in
    zeros.  An empty table gives an empty result.
    """
    usable = stored(usable_rows(rows))
    anchors = usable.where(is_anchor)
    n_rows, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = {"width": width, "levels": levels, "block_rows": block_rows, "n_rows": n_rows}

    def best_positives(anchor: dict, score: np.ndarray, others: np.ndarray, labels: np.ndarray) -> np.ndarray:
        same = np.flatnonzero((labels == anchor["label"]) & (others != anchor["id"]))
        return same[first_by_score(score[same], positives)]

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    found = score_blocks(anchors, usable, best_positives, **blocks)
    positive = stored(found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives).drop("n"))

    low, high = window
    own = positive.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("windows"))  # few per anchor

    def best_negatives(anchor: dict, score: np.ndarray, others: np.ndarray, labels: np.ndarray) -> np.ndarray:
        of = np.array(anchor["windows"], dtype=np.int64)
        other = np.flatnonzero(labels != anchor["label"])
        return other[first_in_windows(score[other], -(-low * of // 100), high * of // 100, negatives)]

    negative = score_blocks(anchors.join(own, "id"), usable, best_negatives, **blocks)
    return open_windows(positive, negative, negatives, window)


def open_windows(positive: DataFrame, negative: DataFrame, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The result of mine_hard_negatives from scored pairs, in one pass over each anchor's pairs.

    A secondary sort: pairs are shuffled by anchor and sorted within
    partitions by (anchor, falling score, positives first, id).  A task then
    reads them as a stream and keeps only the open windows of one anchor.
    """
    low, high = window

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            rows = []
            for anchor_id, score, is_negative, other_id in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor_id != anchor:
                    anchor, opened = anchor_id, []
                if not is_negative:
                    opened.append([other_id, score, 0])
                    continue
                for place in opened:
                    if place[2] < negatives and low * place[1] <= 100 * score <= high * place[1]:
                        place[2] += 1
                        rows.append((anchor_id, place[0], place[2], other_id, place[1], score))
            if rows:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in RESULT.split(", ")])

    both = positive.withColumn("is_negative", F.lit(0)).unionByName(negative.withColumn("is_negative", F.lit(1)))
    key = ["anchor_id", F.desc("score"), "is_negative", "other_id"]
    ordered = both.select("anchor_id", "score", "is_negative", "other_id").repartition("anchor_id").sortWithinPartitions(*key)
    return ordered.mapInArrow(stream, RESULT)
