"""Benchmark passages inside training documents.

A short test item inside a long document shares almost none of the
document's shingles, so comparing whole signatures would miss it.  What
counts is containment: the share of the item's shingles that the document
has.  Items are partitioned by their number of distinct shingles n.  Each
partition gets a MinHash sketch of its own size: the n - ceil(t * n) + 1
smallest shingle hashes.  A document that contains a share t or more of the
item misses fewer shingles than the sketch holds, so it has at least one of
them, and the search loses nothing.  Documents found this way are verified
on the shingles themselves.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

STEP, STEP_BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTES_AT_ONCE = 1 << 20


def _parts_words(char: str) -> bool:
    """Punctuation, symbols, spaces and line ends, with the two spaces of no width."""
    category = unicodedata.category(char)
    return category[0] in "PSZ" or category == "Cc" or char in "\u200b\ufeff"


def _runs(wanted: Callable[[str], bool]) -> str:
    """The characters beyond ASCII that are `wanted`, as ranges of a regular expression."""
    codes = np.array([c for c in range(128, sys.maxunicode + 1) if wanted(chr(c))])
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1))


BETWEEN_WORDS = re.compile(f"[{_runs(_parts_words)}]+")
# Chinese, Japanese, Thai, Lao, Burmese and Khmer put no spaces between words.
UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
# Bytes of ASCII and of the Latin and Cyrillic letters from À to ѿ, among which only × and ÷ are none.
LETTER_BYTES = bytes([*range(0xC0), *range(0xC3, 0xCA), 0xD0, 0xD1])

# Letters and digits of ASCII, and every byte of a longer UTF-8 character.
WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _plain(text: str) -> bytes:
    """Lower-case UTF-8 in which ASCII characters part all words."""
    text = text.lower()
    raw = text.encode("utf-8", "surrogatepass")
    if not raw.translate(None, LETTER_BYTES) and "×" not in text and "÷" not in text:
        return raw
    return UNSPACED.sub(r" \g<0> ", BETWEEN_WORDS.sub(" ", text)).encode("utf-8", "surrogatepass")


def words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of letters and digits, and single characters of scripts without spaces."""
    return WORD.findall(_plain(text or ""))


def shingles(tokens: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(tokens[i:] for i in range(length))))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def run_hashes(texts: list[str], lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: hashes of all word runs of that length, and the text that each run is in.

    All texts are hashed together from prefix sums over their bytes.
    """
    parts = [_plain(t) for t in texts]
    data = np.frombuffer(b"\0".join(parts) + b"\0", dtype=np.uint8)
    inside = WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begin, end = edges[::2], edges[1::2]
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * _powers(STEP, len(data)), dtype=np.uint64)]
    word = (sums[end] - sums[begin]) * _powers(STEP_BACK, len(data))[begin]
    word = (word ^ (word >> np.uint64(32))) * MIX
    owner = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), begin, side="right")
    for length in lengths:
        n = max(0, len(word) - length + 1)
        run = np.zeros(n, dtype=np.uint64)
        for i in range(length):
            run = (run ^ word[i : i + n]) * STEP
            run ^= run >> np.uint64(29)
        whole = owner[:n] == owner[length - 1 : length - 1 + n]
        yield length, run[whole], owner[:n][whole]


class ItemIndex:
    """Sketches of test items, and their shingles for the exact check."""

    def __init__(self, items: Iterable[Row], shingle: int, containment: float):
        self.containment = containment
        self.items: dict[int, tuple[int, list]] = {}
        sketch = defaultdict(list)
        for number, (item_id, text) in enumerate(items):
            tokens = words(text)
            length = min(shingle, len(tokens))
            if not length:
                continue
            self.items[number] = (item_id, length, shingles(tokens, length))
            (_, hashes, _), *_ = run_hashes([text], [length])
            hashes = np.unique(hashes)
            size = len(hashes) - math.ceil(containment * len(hashes) - 1e-9) + 1
            sketch[length] += [(h, number) for h in hashes[:size].tolist()]
        self.sketch = {}
        for length, entries in sketch.items():
            hashes = np.array([h for h, _ in entries], dtype=np.uint64)
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << 20, dtype=bool)
            maybe[hashes >> np.uint64(44)] = True
            self.sketch[length] = (hashes[order], np.array([n for _, n in entries])[order], maybe)

    def candidates(self, texts: list[str]) -> set[tuple[int, int]]:
        """(place of the text, item) for every text that has a hash of the item's sketch."""
        found = set()
        for length, runs, owner in run_hashes(texts, self.sketch):
            hashes, numbers, maybe = self.sketch[length]
            likely = maybe[runs >> np.uint64(44)]
            runs, owner = runs[likely], owner[likely]
            low, high = np.searchsorted(hashes, runs, "left"), np.searchsorted(hashes, runs, "right")
            for text, a, b in zip(owner[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
                found.update((text, n) for n in numbers[a:b].tolist())
        return found

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """Per text, the items that it contains."""
        out: list[list[dict]] = [[] for _ in texts]
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop] or "") <= BYTES_AT_ONCE):
                size += len(texts[stop] or "")
                stop += 1
            by_text = defaultdict(list)
            for place, number in self.candidates([t or "" for t in texts[start:stop]]):
                by_text[start + place].append(number)
            for place, numbers in by_text.items():
                tokens = words(texts[place])
                own = {length: shingles(tokens, length) for length in {self.items[n][1] for n in numbers}}
                for n in sorted(numbers):
                    item_id, length, wanted = self.items[n]
                    share = len(wanted & own[length]) / len(wanted)
                    if share >= self.containment:
                        out[place].append({"item_id": item_id, "containment": share})
            start = stop
        return out


def _slices(benchmark: DataFrame, items_at_once: int) -> Iterator[list[Row]]:
    """The items, `items_at_once` of them at a time."""
    part = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        part.append(row)
        if len(part) == items_at_once:
            yield part
            part = []
    if part:
        yield part


def _found_items(index: Broadcast) -> Column:
    """The items of an index that the column text contains."""

    @F.pandas_udf("array<struct<item_id: long, containment: double>>")
    def search(text: pd.Series) -> pd.Series:
        return pd.Series(index.value.search(text.tolist()))

    # So marked, Spark runs the search once, not again for each filter on its result.
    return search.asNondeterministic()("text")


def contained_items(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8, items_at_once: int = 20_000
) -> DataFrame:
    """docs with an added array column `leaks` of the test items (item_id, containment) each text contains.

    Only one index of at most `items_at_once` items is in memory at a time.  A
    larger benchmark takes several passes with the same result, and each pass
    stores its rows for the next.  A column `leaks` of docs is overwritten.
    An item shorter than a shingle counts as one shingle of its own length.
    Null texts and items without words contain and match nothing.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.withColumn("leaks", F.array().cast("array<struct<item_id: long, containment: double>>"))
    index = None
    for part in _slices(benchmark, items_at_once):
        if index is not None:
            docs = stored(docs)
            index.destroy()
        index = context.broadcast(ItemIndex(part, shingle, containment))
        docs = docs.withColumn("leaks", F.concat("leaks", _found_items(index)))
    return docs


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """One row (doc_id, item_id, containment) per document and test item that it contains.

    docs needs doc_id and text, benchmark item_id and text; other columns
    are ignored.  Null or empty texts and empty tables give no rows.
    Repeated documents and items each get their rows.
    """
    return (
        contained_items(docs.select("doc_id", "text"), benchmark, shingle, containment)
        .select("doc_id", F.explode("leaks").alias("leak"))
        .select("doc_id", "leak.item_id", "leak.containment")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents that contain no test item, with their columns as they were."""
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text")
    return contained_items(row, benchmark, shingle, containment).where(F.size("leaks") == 0).select("doc.*")
