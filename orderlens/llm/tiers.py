"""Documents packed into training sequences of several window sizes.

A document goes to the tier of the shortest window that holds it.  Each tier
opens a window per document and fills the gap behind it with whole documents
of shorter tiers: those that fill it exactly, else the longest.  Only a gap
that none of them fits is closed by cutting the longest one left.  So nearly all documents stay whole, and short ones are not
all pushed into the longest window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.packing import token_pieces
from orderlens.llm.tokens import vocabulary_path

WINDOWS = (2048, 1024, 512, 256)
Part = tuple[int, int, int]  # piece, first token taken of it, number of tokens


@dataclass
class Sequence:
    window: int
    parts: list[Part]


class Shelf:
    """Unplaced parts by length; finds the one that a gap needs at once."""

    def __init__(self, lengths: list[int]):
        self.parts: dict[int, list[Part]] = {}
        self.top = max(lengths, default=0)
        self.filled = 0  # bit n is set if there is a part of length n
        self.mirror = 0  # the same with bit top - n
        for piece in range(len(lengths) - 1, -1, -1):
            self.put((piece, 0, lengths[piece]))

    def put(self, part: Part) -> None:
        self.parts.setdefault(part[2], []).append(part)
        self.filled |= 1 << part[2]
        self.mirror |= 1 << (self.top - part[2])

    def longest(self, most: int) -> int:
        """Length of the longest part of at most `most` tokens; 0 if there is none."""
        return max((self.filled & ((2 << most) - 1)).bit_length() - 1, 0)

    def fitting(self, room: int) -> int:
        """Length of the part to put in a gap: one that fills it alone or with one more, else the longest."""
        longest = self.longest(room)
        if longest == room or not longest:
            return longest
        other = self.mirror >> (self.top - room) if room <= self.top else self.mirror << (room - self.top)
        pairs = self.filled & other
        if not room % 2 and len(self.parts.get(room // 2, ())) == 1:
            pairs &= ~(1 << (room // 2))
        return pairs.bit_length() - 1 if pairs else longest

    def take(self, length: int) -> Part:
        part = self.parts[length].pop()
        if not self.parts[length]:
            self.filled ^= 1 << length
            self.mirror ^= 1 << (self.top - length)
        return part


def fill_windows(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> list[Sequence]:
    """Sequences that hold every token of pieces with these lengths once.

    No piece may exceed the first window; windows fall.  Every sequence fills
    its window, but for the last tokens of all: they are cut into sequences
    of falling powers of two, which need no padding either.
    """
    shelf, sequences = Shelf(lengths), []
    for window, shorter in zip(windows, (*windows[1:], 0)):
        while (length := shelf.longest(window)) > shorter:
            parts = [shelf.take(length)]
            room = window - length
            while room and shelf.filled:
                if fitting := shelf.fitting(room):
                    parts.append(shelf.take(fitting))
                    room -= fitting
                else:
                    piece, start, longer = shelf.take(shelf.longest(window))
                    parts.append((piece, start, room))
                    shelf.put((piece, start + room, longer - room))
                    room = 0
            sequences += [Sequence(window, parts)] if not room else cut_rest(parts)
    return sequences


def cut_rest(parts: list[Part]) -> list[Sequence]:
    """The same tokens in sequences whose lengths are falling powers of two."""
    rest, sequences = sum(n for _, _, n in parts), []
    parts = parts[::-1]
    while rest:
        window = room = 1 << (rest.bit_length() - 1)
        taken = []
        while room:
            piece, start, n = parts.pop()
            taken.append((piece, start, min(n, room)))
            if n > room:
                parts.append((piece, start + room, n - room))
            room -= taken[-1][2]
        sequences.append(Sequence(window, taken))
        rest -= window
    return sequences


def deal_steps(sequences: list[Sequence], step_tokens: int) -> list[int]:
    """A training step for each sequence.

    The sequences of a step have one window size and at most `step_tokens`
    tokens together.  Steps of one size differ by at most one sequence, and
    are dealt back and forth by falling attention cost (the sum of squared
    part lengths), so that no step waits long for a costly one.
    """
    steps, first = [0] * len(sequences), 0
    windows = np.array([s.window for s in sequences], dtype=np.int64)
    cost = np.array([sum(n * n for _, _, n in s.parts) for s in sequences], dtype=np.int64)
    for window in np.unique(windows)[::-1].tolist():
        own = np.flatnonzero(windows == window)
        own = own[np.argsort(-cost[own], kind="stable")]
        n = -(-len(own) // max(1, step_tokens // window))
        for i, sequence in enumerate(own.tolist()):
            turn, at = divmod(i, n)
            steps[sequence] = first + (n - 1 - at if turn % 2 else at)
        first += n
    return steps


def pack_tiers(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    windows: tuple[int, ...] = WINDOWS,
    end: int = 1,
    step_tokens: int = 1 << 16,
    group_bytes: int = 1 << 23,
) -> DataFrame:
    """The token ids of all documents, packed into sequences of the given window sizes.

    Returns a row per piece: doc_id, start (the document's ids before it),
    length, ids (little-endian 32-bit numbers), doc_tokens, sequence_id,
    offset, window (the sequence's length) and step.  To train, read a step's
    sequences, and each one's pieces by offset.

    Pieces are dealt by hash into groups of about `group_bytes` of text, each
    packed by one task, so tasks stay equal however many documents there are
    and however long each is.  A group leaves at most one short sequence of
    each power of two.

    docs needs doc_id and text; other columns are ignored.  Null and empty
    texts are one id long, the final `end`.  Repeated rows are packed like
    any others, and an empty table gives an empty result.
    """
    pieces = token_pieces(docs, vocabulary_path(tokenizer_dir), windows[0], end).drop("piece")
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 4)).first()[0] or 0
    groups = -(-size // group_bytes) or 1
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step"]

    def place(group: pa.Table) -> pa.Table:
        # In one order, so that a task run again gives the same sequences.
        order = pc.sort_indices(group, [(c, "ascending") for c in ("doc_id", "start", "length", "ids")]).to_numpy()
        sequences = fill_windows(group["length"].to_numpy()[order].tolist(), windows)
        base = group["packed"][0].as_py() << 32
        rows = []
        for i, (sequence, step) in enumerate(zip(sequences, deal_steps(sequences, step_tokens))):
            offset = 0
            for piece, start, length in sequence.parts:
                rows.append((order[piece], start, length, base + i, offset, sequence.window, base + step))
                offset += length
        piece, skipped, length, sequence_id, offset, window, step = np.array(rows, dtype=np.int64).T
        ids = [group["ids"][p].as_buffer()[4 * s : 4 * (s + n)].to_pybytes() for p, s, n, *_ in rows]
        whole = group.select(["doc_id", "start", "doc_tokens"]).take(piece)
        start = whole["start"].to_numpy() + skipped
        values = [whole["doc_id"], start, length, pa.array(ids, pa.binary()), whole["doc_tokens"], sequence_id, offset, window, step]
        return pa.table(dict(zip(columns, values)))

    schema = ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in columns)
    dealt = pieces.withColumn("packed", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("packed").applyInArrow(place, schema)
