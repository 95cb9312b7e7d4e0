"""Stretches of a text that repeat themselves word for word, such as stuck generators and copied menus.

A run is a stretch of words with a period: each word equals the one that
many words before it.  A run of period q that begins at word s makes the
suffixes at s and s + q share a long beginning.  So suffixes are united into
classes by falling length of what they share, as Kruskal's algorithm unites
nodes by rising weight.  Each class keeps its positions in order, and two
that become neighbours no farther apart than allowed are a run's seed.  No
position between them shares as much, so their distance is the smallest
period, and what they share ends where the run ends.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CHARS_AT_ONCE = 1 << 24
Run = tuple[int, int, int]  # start, length, period

RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


def ranked_stretches(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words from each position, until all differ.

    Ranks start at 1; each array has a final 0 for the end of the text.
    """
    levels = [np.append(np.unique(words, return_inverse=True)[1] + 1, 0)]
    while (last := levels[-1]).max() < len(words):
        width = 1 << (len(levels) - 1)
        following = np.zeros(len(words), dtype=np.int64)
        following[: len(words) - width] = last[width:-1]
        levels.append(np.append(np.unique(last[:-1] * (len(words) + 1) + following, return_inverse=True)[1] + 1, 0))
    return levels


def shared_beginnings(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and how many words each shares with the next one."""
    suffixes = np.argsort(levels[-1][:-1])
    first, second = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        equal = levels[level][first] == levels[level][second]
        first[equal] += 1 << level
        second[equal] += 1 << level
    return suffixes, first - suffixes[:-1]


def find_runs(words: list[str], least_length: int = 6, least_exponent: int = 4) -> list[Run]:
    """Runs of at least `least_length` words and `least_exponent` periods, by start, then period.

    No run can be made longer on either side, and each has its smallest
    period.  least_exponent is 2 or more.
    """
    number: dict[str, int] = {}
    ids = [number.setdefault(w, len(number)) for w in words]
    if len(ids) < least_length or len(number) == len(ids):
        return []
    # What the suffixes of a run's seed share at least, over all periods.
    near = least_length // least_exponent
    least_shared = min(max(least_length, least_exponent * q) - q for q in (near or 1, near + 1))
    suffixes, shared = shared_beginnings(ranked_stretches(np.array(ids)))
    links = np.flatnonzero(shared >= least_shared)
    links = links[np.argsort(-shared[links], kind="stable")]
    home = {i: i for link in links.tolist() for i in (link, link + 1)}
    classes = {i: [int(suffixes[i])] for i in home}
    runs: list[Run] = []

    def root(i: int) -> int:
        while home[i] != i:
            home[i] = i = home[home[i]]
        return i

    def seed(start: int, period: int, common: int) -> None:
        extends = start and ids[start - 1] == ids[start - 1 + period]
        if not extends and period + common >= least_length:
            runs.append((start, period + common, period))

    for link, common in zip(links.tolist(), shared[links].tolist()):
        large, small = root(link), root(link + 1)
        if len(classes[large]) < len(classes[small]):
            large, small = small, large
        home[small] = large
        kept, added = classes[large], classes.pop(small)
        farthest = common // (least_exponent - 1)
        for i, position in enumerate(added):
            at = bisect(kept, position)
            # Neighbours within `added` are old ones.
            if at and position - kept[at - 1] <= farthest and (not i or added[i - 1] < kept[at - 1]):
                seed(kept[at - 1], position - kept[at - 1], common)
            if at < len(kept) and kept[at] - position <= farthest and (i + 1 == len(added) or added[i + 1] > kept[at]):
                seed(position, kept[at] - position, common)
            kept.insert(at, position)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[Run]) -> str:
    """The words without the repeats: of each run only the first period stays."""
    if not runs:
        return " ".join(words)
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return " ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def collapse_repeats(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """Each document's runs, and its text without their repeats.

    Returns doc_id, runs (an array of start, length and period, counted in
    words between white space) and collapsed (the words that stay, joined by
    one space).

    docs needs doc_id and text; other columns are ignored.  Null and empty
    texts have no runs and an empty collapsed text.  Texts are searched
    whole, each on its own, so repeated rows give repeated results; memory
    grows with the longest text.  An empty table gives an empty result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = WORD.findall(text.as_py() or "")
                runs = find_runs(words, least_length, least_exponent)
                listed = [{"start": s, "length": n, "period": q} for s, n, q in runs]
                rows.append({"doc_id": doc_id, "runs": listed, "collapsed": collapse(words, runs)})
                size += len(rows[-1]["collapsed"])
                if size >= CHARS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema=RESULT)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=RESULT)

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)
