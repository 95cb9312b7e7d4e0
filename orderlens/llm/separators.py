"""Token counts of documents in flat token files that have no index.

A token file is a plain row of little-endian 16-bit ids in which a separator
id ends each document.  Files are read by byte ranges and scanned for
separators in blocks.  A block doesn't know where in its file it lies, and a
document may begin in one block and end in a later one; a prefix scan over the
blocks' summaries settles both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored
from orderlens.llm.tokens import word_encoder


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, separator: int) -> None:
    """Write the documents' ids as flat files: 16-bit ids, with `separator` after each document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path, special_as_text=True)  # only a document's end gives the separator
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(t.as_py()), "<u4").astype("<u2").tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    mark = separator.to_bytes(2, "little").decode("latin-1")
    rows = docs.select("text").mapInArrow(encode, "ids binary")
    rows.select(F.col("ids").cast("string")).write.option("lineSep", mark).option("encoding", "ISO-8859-1").text(path)


BLOCK = "file string, size long, range long, block int, bytes long, ends array<long>"


def scan_blocks(spark: SparkSession, path: str, separator: int) -> DataFrame:
    """Blocks of the files in a folder, each a stretch of bytes, with the places where a separator may lie.

    Spark's text reader splits files of any size, so they are read as lines
    that end with the separator's low byte.  Lines that follow each other in
    one Arrow batch make a block.  `ends` has the bytes of the block at which
    the separator's two bytes begin, -1 if the block before ends with the
    first of them.  Some may straddle two ids: only those at an even place of
    the file count.
    """
    high, low = divmod(separator, 256)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            lines, files, ranges = batch.column(0).cast(pa.binary()), batch.column(1).dictionary_encode(), batch.column(3).to_numpy()
            places = np.frombuffer(lines.buffers()[1], "<i4")[lines.offset : lines.offset + len(lines) + 1]
            content = np.frombuffer(lines.buffers()[2], "u1")
            changed = (np.diff(files.indices.to_numpy()) != 0) | (np.diff(ranges) != 0)
            for first, stop in pairwise([0, *(np.flatnonzero(changed) + 1), len(lines)]):
                here = (files[first].as_py(), int(ranges[first]))
                block = block + 1 if here == last else 0
                last = here
                part = content[places[first] : places[stop]]
                ends = np.flatnonzero((part[:-1] == low) & (part[1:] == high))
                if part[0] == high and (block or here[1]):
                    ends = np.r_[-1, ends]
                yield pa.RecordBatch.from_pydict(
                    {
                        "file": [here[0]],
                        "size": [batch.column(2)[int(first)].as_py()],
                        "range": [here[1]],
                        "block": [block],
                        "bytes": [len(part)],
                        "ends": [ends],
                    },
                    schema=pa.schema(
                        [("file", pa.string()), ("size", pa.int64()), ("range", pa.int64()), ("block", pa.int32())]
                        + [("bytes", pa.int64()), ("ends", pa.list_(pa.int64()))]
                    ),
                )

    mark = bytes([low])
    lines = spark.read.option("lineSep", mark.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
    return lines.select(
        F.concat(F.col("value").cast("binary"), F.lit(mark)),
        F.col("_metadata.file_path"),
        F.col("_metadata.file_size"),
        F.col("_metadata.file_block_start"),
    ).mapInArrow(scan, BLOCK)


def count_document_tokens(spark: SparkSession, path: str, separator: int) -> DataFrame:
    """One row per document of the token files in a folder: file, document (from 0), start and n_tokens.

    n_tokens leaves the separator out, so an empty document has 0.  Ids after
    the last separator of a file are a document too, one that was cut off
    (`complete` is false).  An empty file has no documents, and half an id at
    a file's end is ignored.  Files may have any size; one document may hold
    up to 2 GB.
    """
    blocks = stored(scan_blocks(spark, path, separator))

    def at(parity: int) -> Column:
        return F.filter("ends", lambda e: F.pmod(e, F.lit(2)) == parity)

    # One short row per block, so that one task can order the blocks of a huge file.
    summary = blocks.select(
        "file", "size", "range", "block", "bytes", *(F.struct(F.size(at(p)).alias("n"), F.array_max(at(p)).alias("last")).alias(f"at{p}") for p in (0, 1))
    )
    order = Window.partitionBy("file").orderBy("range", "block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # The reader leaves out three bytes at the start of a file that look like a byte order mark. They hold no
    # separator: its low byte would have ended the line among them.
    skipped = F.when(F.sum("bytes").over(Window.partitionBy("file")) < F.col("size"), 3).otherwise(0)
    placed = summary.withColumn("offset", skipped + F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
    own = F.when(F.col("offset") % 2 == 0, F.col("at0")).otherwise(F.col("at1"))
    carried = placed.withColumn("own", own).select(
        "file",
        "range",
        "block",
        "offset",
        F.coalesce(F.sum("own.n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max(F.expr("(offset + own.last) div 2")).over(earlier) + 1, F.lit(0)).alias("open"),
        F.lead("block").over(order).isNull().alias("last"),
    )
    real = F.filter("ends", lambda e: (e + F.col("offset")) % 2 == 0)
    ends = F.transform(real, lambda e: F.shiftright(e + F.col("offset"), 1))
    whole = blocks.join(carried, ["file", "range", "block"]).withColumn("ends", ends).withColumn("stop", F.expr("size div 2"))
    final = F.coalesce(F.array_max("ends") + 1, F.col("open"))
    cut_off = F.when(F.col("last") & (final < F.col("stop")), F.array("stop")).otherwise(F.array().cast("array<long>"))
    return (
        whole.withColumn("whole", F.size("ends"))
        .withColumn("ends", F.concat("ends", cut_off))
        .select("file", "before", "open", "whole", "ends", F.posexplode("ends").alias("i", "end"))
        .withColumn("start", F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1))
        .select(
            "file",
            (F.col("before") + F.col("i")).alias("document"),
            "start",
            (F.col("end") - F.col("start")).alias("n_tokens"),
            (F.col("i") < F.col("whole")).alias("complete"),
        )
    )
