"""Find passages of a benchmark inside documents, also when a few characters were changed.

A random walk (CGK embedding) reads a window character by character; at each step a fixed random
bit of the current character decides whether the walk moves on or reads it again. Two windows that
differ by a few insertions, deletions or changes soon walk in step again, so their outputs agree in
most places: edit distance has become Hamming distance. Each of several samples of places then
gives one hash of a window, and windows of a document and of an item that share one are candidates.
An exact edit distance over the item's whole length decides.

Windows start at every word of the documents and of the items, so each word of an item that was
copied is another chance to find it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.textbytes import LOWER, SPACE, blocks, mix, slices, word_spans

#: Share of an item that may be edited, in percent, and the share of items changed that much that shall be found.
MAX_EDITS, RECALL = 20, 0.9
#: Steps of the walk over a window, and places in each sample. Fewer places find more per sample, but let many chance candidates through to the edit check.
STEPS, PLACES = 48, 14


def samples_needed(recall: float, max_edits: int, places: int) -> int:
    """Samples that find the share ``recall`` of the items with ``max_edits`` percent of edits.

    Fitted to measurements on random edits of about a fifth of the text: a place of two matching windows
    differs with 0.87 times the edited share, and an item gives as many chances as 2.45 independent windows.
    """
    return math.ceil(math.log(1 - recall) / -(2.45 * (1 - 0.87 * max_edits / 100) ** places))


SAMPLES = samples_needed(RECALL, MAX_EDITS, PLACES)
#: Windows that walk together: few enough for their state to stay in the processor's cache.
_TOGETHER = 8192
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000

_random = np.random.default_rng(42)
_MOVES = _random.integers(0, 2, (STEPS, 256)).astype(np.intp)
_VALUES = _random.integers(1, 2**63, (STEPS, 256), dtype=np.uint64)
_SAMPLED = np.zeros((SAMPLES, STEPS), dtype=bool)
for _row in _SAMPLED:
    _row[_random.choice(STEPS, PLACES, replace=False)] = True


def _plain(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased, every ASCII white space as a space."""
    return np.where(SPACE, np.uint8(0x20), LOWER)[data]


def window_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hashes of the windows of ``data`` that begin at ``starts``: a row for each sample of places."""
    data = np.concatenate((data, np.full(STEPS, 0x20, np.uint8))).astype(np.intp)
    hashes = np.zeros((SAMPLES, len(starts)), dtype=np.uint64)
    for first in range(0, len(starts), _TOGETHER):
        at = starts[first : first + _TOGETHER].astype(np.intp)
        part = hashes[:, first : first + _TOGETHER]
        for step in range(STEPS):
            read = data.take(at)
            if _SAMPLED[:, step].any():
                value = _VALUES[step].take(read)
                for k in np.flatnonzero(_SAMPLED[:, step]):
                    part[k] += value
            at += _MOVES[step].take(read)
    return mix(hashes)


def edit_distance_within(item: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and the end of the first such part.

    Bit-parallel: one big integer holds a column of the distance table.
    """
    size = len(item)
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best, where = size, 0
    for j, c in enumerate(text):
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (~(diagonal | up) & full), up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (~(diagonal | rise) & full), rise & diagonal
        if distance < best:
            best, where = distance, j + 1
    return best, where


class ItemIndex:
    """The window hashes of a pass's items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.texts = []
        entries: list[list[np.ndarray]] = [[] for _ in range(SAMPLES)]
        places: list[tuple[int, int]] = []
        self.short = []
        for k, (_, text) in enumerate(items):
            data = _plain(np.frombuffer(" ".join(text.split()).encode(), np.uint8))
            self.texts.append(data.tobytes())
            starts, _ = word_spans(data, np.array([0, len(data)]))
            whole = starts[starts <= len(data) - STEPS]
            if not len(whole):
                self.short.append(k)
                continue
            places += [(k, int(s)) for s in whole]
            for sample, hashes in zip(entries, window_hashes(data, whole), strict=True):
                sample.append(hashes)
        self.places = np.array(places, dtype=np.int64).reshape(-1, 2)
        # Most windows of a document are ruled out by a bitmap with sixteen places for each window of the items.
        self.shift = np.uint64(64 - max(12, (16 * len(places)).bit_length()))
        self.samples = []
        for sample in entries:
            hashes = np.concatenate([*sample, np.zeros(0, np.uint64)])
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
            seen[(hashes >> self.shift).astype(np.int64)] = True
            self.samples.append((hashes[order], order, seen))

    def candidates(self, data: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """(item, start the item would have in ``data``), where a window's hash is one of the item's."""
        found = set()
        if not len(self.places):
            return found
        for hashes, (known, order, seen) in zip(window_hashes(data, starts), self.samples, strict=True):
            maybe = np.flatnonzero(seen[(hashes >> self.shift).astype(np.int64)])
            low, high = np.searchsorted(known, hashes[maybe]), np.searchsorted(known, hashes[maybe], side="right")
            for window, a, b in zip(maybe[low < high], low[low < high], high[low < high], strict=True):
                for k, offset in self.places[order[a:b]]:
                    found.add((int(k), int(starts[window] - offset)))
        return found


def _search(items: list[tuple[int, str]], max_edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in slices(batches):
            ids, out = batch.column("doc_id").to_pylist(), []
            for first, end, raw, offsets in blocks(batch.column("text")):
                data = _plain(raw)
                # A run of white space reads as one space, as in the items.
                keep = np.ones(len(data), dtype=bool)
                keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
                source = np.flatnonzero(keep)
                data, bounds = data[keep], np.searchsorted(source, offsets)
                starts, _ = word_spans(data, bounds)
                whole = data.tobytes()
                best: dict[tuple[int, int], tuple[int, int]] = {}
                tried = set()
                for k, start in index.candidates(data, starts):
                    item = index.texts[k]
                    row = int(np.searchsorted(bounds, max(start, 0) + len(item) // 2, side="right")) - 1
                    slack = len(item) * max_edits // 100
                    if row >= end - first or (k, row, start // (slack + 1)) in tried:
                        continue
                    tried.add((k, row, start // (slack + 1)))
                    low, high = max(int(bounds[row]), start - 2 * slack), min(int(bounds[row + 1]), start + len(item) + 2 * slack)
                    region = whole[low:high]
                    exact = region.find(item)
                    edits, at = (0, exact + len(item)) if exact >= 0 else edit_distance_within(item, region)
                    if edits <= slack:
                        best[k, row] = min(best.get((k, row), (edits, low + at)), (edits, low + at))
                for k in index.short:
                    item, at = index.texts[k], -1
                    while item and (at := whole.find(item, at + 1)) >= 0:
                        row = int(np.searchsorted(bounds, at, side="right")) - 1
                        if at + len(item) <= bounds[row + 1]:
                            best.setdefault((k, row), (0, at + len(item)))
                out += [(ids[first + row], index.ids[k], edits, len(index.texts[k]), int(source[at - 1] + 1 - offsets[row]))
                        for (k, row), (edits, at) in best.items()]
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "item_id", "edits", "item_bytes", "end_byte"])

    return run


def find_leaks(docs: DataFrame, items: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Benchmark items that occur in documents: (doc_id, item_id, edits, item_bytes, end_byte).

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. An item occurs in a document if some part of the text lies within an edit distance of
    ``max_edits`` percent of the item's length in bytes; case of A-Z and the kind and amount of
    white space don't count. The search finds ``RECALL`` of the items with 20 percent of edits, and more
    of those with less. One row per document and item holds the best such part: its edits and
    where it ends in the text. Items shorter than one window are found only unchanged. Null or
    empty texts and items match nothing. A repeated row gives a row for each copy.

    The items are a query set: they reach the tasks in passes of bounded size, and each pass reads
    all documents once, without a shuffle.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    found, block = None, []

    def scan(block: list[tuple[int, str]]) -> DataFrame:
        return docs.mapInArrow(_search(block, max_edits), "doc_id long, item_id long, edits long, item_bytes long, end_byte long")

    for row in items.selectExpr("cast(item_id as long) item_id", "text").filter("trim(text) != ''").toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == ITEMS_PER_PASS:
            found, block = scan(block) if found is None else found.unionByName(scan(block)), []
    if block or found is None:
        found = scan(block) if found is None else found.unionByName(scan(block))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The documents in which no item occurs, with their columns unchanged."""
    from sluice.llm.storage import stored

    leaked = stored(find_leaks(docs, items, max_edits).select("doc_id").distinct())
    return docs.join(leaked, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
