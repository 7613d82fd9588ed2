"""Find the stretches of a text that repeat themselves, and collapse them to one period.

A run is a stretch of words with period q, at least two periods long, that neither neighbouring
word extends. Every run holds a Lyndon word of its period's length that is the longest one at its
place, under some order of the words or under its inverse. So the longest Lyndon words at all
places, under both orders, name every run there can be, and comparing the text with itself a period
further on tells how far each one reaches.

A run of ``least`` words or more repeats some ``least / 2`` words that follow each other, and such
repeats cover it wholly. Only the stretches they cover are searched; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.textbytes import blocks, mix, shingle_hashes, slices, word_hashes, word_spans


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``codes``.

    The first phase of Baier's suffix sorting. Suffixes start out grouped by their first symbol, and
    the groups are taken from the highest to the lowest. Each suffix of a group points to the nearest
    place before it that lies in a lower group. The word of that place grows by the group's word for
    every pointer it gets, and the place moves to a new group just above its old one.
    """
    symbols = {c: k for k, c in enumerate(sorted(set(codes)))}
    group_of = [symbols[c] for c in codes]
    members: list[list[int]] = [[] for _ in symbols]
    for place, group in enumerate(group_of):
        members[group].append(place)
    below, above = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
    lengths = [1] * len(codes)
    lower = list(range(len(codes)))  # the place itself while its group is to come, else one further left
    group = len(symbols) - 1
    while group >= 0:
        places = [i for i in members[group] if group_of[i] == group]
        for i in places:
            lower[i] = i - 1
        pointers: dict[int, int] = {}
        for i in places:
            j = i - 1
            while j >= 0 and lower[j] != j:
                j = lower[j]
            k = i
            while k > j and lower[k] != j:
                lower[k], k = j, lower[k]
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        if pointers:
            grown = lengths[places[0]]
            moved: dict[tuple[int, int], list[int]] = {}
            for j, count in pointers.items():
                lengths[j] += count * grown
                moved.setdefault((count, group_of[j]), []).append(j)
            for count, old in sorted(moved, reverse=True):
                new = len(members)
                members.append(moved[count, old])
                for j in members[new]:
                    group_of[j] = new
                below.append(old)
                above.append(above[old])
                below[above[old]], above[old] = new, new
        group = below[group]
    return lengths


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays of one length agree."""
    done, width = 0, 16
    while done < len(left):
        differ = np.flatnonzero(left[done : done + width] != right[done : done + width])
        if len(differ):
            return done + int(differ[0])
        done += width
        width *= 4
    return len(left)


def find_runs(codes: np.ndarray, least: int = 2) -> list[tuple[int, int, int]]:
    """All runs of ``least`` symbols or more: (start, length, period), by start and period."""
    n, found = len(codes), set()
    back = codes[::-1]
    for order in (codes, -codes):
        periods = np.array(lyndon_lengths(order.tolist()), dtype=np.int64)
        places = np.arange(n)
        ends = places + periods
        goes_on = (ends < n) & (codes[np.minimum(ends, n - 1)] == codes)
        began = (places > 0) & (codes[places - 1] == codes[ends - 1])
        reached: dict[int, int] = {}  # by period: the end of the last run found
        for i in np.flatnonzero(goes_on | began).tolist():
            p = int(periods[i])
            if i + p <= reached.get(p, 0):
                continue  # this Lyndon word lies in that run
            after = _agreement(codes[i : n - p], codes[i + p :])
            before = _agreement(back[n - i :], back[n - i - p : n - p])
            if before + after >= p:
                reached[p] = i + p + after
                if before + p + after >= least:
                    found.add((i - before, before + p + after, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretches(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches of words that repeats of ``size`` words within a row cover."""
    if len(words) <= size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = mix(shingle_hashes(words, size) ^ mix(rows[: len(words) - size + 1].astype(np.uint64)))
    whole = np.flatnonzero(rows[: len(grams)] == rows[size - 1 :])
    order = whole[np.argsort(grams[whole], kind="stable")]
    same = grams[order[1:]] == grams[order[:-1]]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, order[repeated], 1)
    np.add.at(change, order[repeated] + size, -1)
    covered = np.cumsum(change)[:-1] > 0
    starts = covered.copy()
    starts[1:] &= ~covered[:-1] | (rows[1:] != rows[:-1])
    ends = covered.copy()
    ends[:-1] &= ~covered[1:] | (rows[1:] != rows[:-1])
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: list[list[tuple[int, int, int]]] = []
            collapsed: list[bytes] = []
            for first, end, data, offsets in blocks(batch.column("text")):
                starts, ends = word_spans(data, offsets)
                words = word_hashes(data, starts, ends, fold_case=False)
                cuts = np.searchsorted(starts, offsets)
                rows = np.repeat(np.arange(end - first), np.diff(cuts))
                runs: dict[int, list[tuple[int, int, int]]] = {}
                for a, b in zip(*repeated_stretches(words, rows, (least + 1) // 2), strict=True):
                    if b - a >= least:
                        codes = np.unique(words[a:b], return_inverse=True)[1].astype(np.int64)
                        row, shift = int(rows[a]), int(a - cuts[rows[a]])
                        runs.setdefault(row, []).extend((s + shift, n, p) for s, n, p in find_runs(codes, least))
                raw = data.tobytes()
                for row in range(end - first):
                    text = raw[offsets[row] : offsets[row + 1]].split()
                    if row in runs:
                        kept = np.ones(len(text), dtype=bool)
                        for start, length, period in runs[row]:
                            kept[start + period : start + length] = False
                        text = [text[i] for i in np.flatnonzero(kept)]
                    found.append(runs.get(row, []))
                    collapsed.append(b" ".join(text))
            spans = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The runs of every text and the text without their repeats: (doc_id, runs, collapsed).

    ``runs`` lists (start, length, period) in words, from 0, by start and period, of all runs that
    have ``least`` words and two periods or more. ``collapsed`` has the text's words joined by single
    spaces, less those that some run holds after its first period. Words are split at ASCII white
    space. A null or empty text, or one without words, has no runs and an empty text. ``docs`` needs
    ``doc_id`` and ``text``; repeated rows are searched each, other columns are ignored. No row
    depends on another, so there is no shuffle.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _search(least), "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
