"""Documents packed into training sequences by vector best fit."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tokens import vocabulary_path, word_encoder

IDS_AT_ONCE = 1 << 24


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each kind of room counts when pieces compete.

    attention is the sum of squared piece lengths: the cost of attention
    that stays within documents.  By default only the tokens can run out.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


def token_pieces(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end: int = 0) -> DataFrame:
    """Each document's ids with a final `end`, cut into pieces of at most `longest` ids.

    Returns doc_id, piece, start, length, doc_tokens (the document's ids in
    all) and ids (little-endian 32-bit numbers).  A null text is an empty
    one: its only id is the final one.
    """
    final = end.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        names = ["doc_id", "piece", "start", "length", "doc_tokens", "ids"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for texts in batches:
            rows, size = [], 0
            for doc_id, text in zip(texts.column(0).to_pylist(), texts.column(1)):
                ids = encoder.encode(text.as_py()) + final
                for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[at : at + 4 * longest]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, len(ids) // 4, part))
                size += len(ids)
                if size >= IDS_AT_ONCE:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)

    schema = "doc_id long, piece int, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, longest pieces first.

    A piece goes where every capacity suffices and the weighted norm of the
    room left over is smallest; with no such sequence it opens a new one.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    weights = np.array(capacity.weights)[:, None]
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2])
    room = np.zeros((3, len(lengths)))  # of the open sequences
    number = np.zeros(len(lengths), dtype=np.int64)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    opened = made = 0
    for i in np.argsort(-lengths, kind="stable"):
        left = room[:, :opened] - need[:, i : i + 1]
        fits = (left >= 0).all(axis=0)
        if fits.any():
            norm = (weights * (left / limits[:, None]) ** 2).sum(axis=0)
            at = int(np.where(fits, norm, np.inf).argmin())
        else:
            at, opened, made = opened, opened + 1, made + 1
            room[:, at], number[at] = limits, made - 1
        sequence[i], offset[i] = number[at], limits[0] - room[0, at]
        room[:, at] -= need[:, i]
        if room[:2, at].min() <= 0:  # full: the last open sequence takes its place
            opened -= 1
            room[:, at], number[at] = room[:, opened], number[opened]
    return sequence, offset


def pack(pieces: DataFrame, n_docs: int, capacity: Capacity = Capacity(), group_size: int = 8192) -> DataFrame:
    """pieces with a sequence_id and an offset; no sequence exceeds a capacity.

    pieces needs doc_id, piece and length, and keeps all its columns.  They
    are dealt by hash into groups of about `group_size` documents, and each
    group is packed by one task, so tasks stay equal at every scale.  Each
    group may leave one or two sequences partly empty.
    """
    groups = max(1, -(-n_docs // group_size))
    columns = pieces.columns
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group[columns].assign(sequence_id=(int(group["packed"].iloc[0]) << 40) + sequence, offset=offset)

    dealt = pieces.withColumn("packed", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("packed").applyInPandas(place, schema)


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: Capacity = Capacity(), with_ids: bool = False
) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences.

    Returns doc_id, piece, start, length, ids_crc32 (of the piece's ids as
    little-endian 32-bit numbers), sequence_id and offset, and `with_ids`
    the ids themselves.  A sequence is its pieces' ids in order of offset.

    docs needs doc_id and text; other columns are ignored.  Null and empty
    texts are one end-of-document id long.  Repeated rows are packed like
    any others, and an empty table gives an empty result.
    """
    pieces = token_pieces(docs, vocabulary_path(tokenizer_dir), capacity.tokens)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("doc_tokens")
    if not with_ids:
        return pack(pieces.drop("ids"), docs.count(), capacity)
    # Groups hold the ids too, so their number follows the size of the texts: 2048 documents of 4 KB each.
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 4096)).first()[0] or 0
    return pack(pieces, size // 4096, capacity, group_size=2048)
