"""Language of texts by prediction by partial matching over bytes.

For every language, counts of bytes after contexts of up to four bytes form a context tree. A byte
seen after the longest context takes its share there; an unseen one pays the context's escape
probability and is predicted from a context one byte shorter. The language whose frozen statistics
encode a text in the fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.textbytes import LOWER, blocks, slices

#: Longest context in bytes.
ORDER = 4
#: About how many documents of each language train its tree.
SAMPLE_DOCUMENTS = 400

_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def _plain(data: np.ndarray) -> np.ndarray:
    """Letters in lower case, including the accented ones of two bytes; other ASCII characters are spaces."""
    out = _LETTERS[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[accented] += 0x20
    return out


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the four before it as one number; before a text there are spaces."""
    grams = data.astype(np.uint64)
    for back in range(1, ORDER + 1):
        shift = np.uint64(8 * back)
        grams[back:] |= data[:-back].astype(np.uint64) << shift
        lengths = np.minimum(np.diff(offsets), back)
        for k in range(back):
            at = offsets[:-1][lengths > k] + k
            grams[at] = (grams[at] & ~(np.uint64(255) << shift)) | (np.uint64(0x20) << shift)
    return grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for first, end, raw, offsets in blocks(batch.column("text")):
            grams = _grams(_plain(raw), offsets)
            owner = np.repeat(langs[first:end], np.diff(offsets))
            for lang in set(langs[first:end]):
                values, counts = np.unique(grams[owner == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))],
                    names=["lang", "gram", "n"])


class ContextTrees:
    """Code lengths, in nats, of a byte after its context in every language."""

    def __init__(self, langs: list[str], owner: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.langs = langs
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # by context length: grams, their code lengths
        self.escapes: list[tuple[np.ndarray, np.ndarray]] = []  # by context length: contexts, cost of an escape
        n = len(langs)
        shorter = np.full((1, n), np.log(256.0))
        for order in range(ORDER + 1):
            keys, place = np.unique(grams & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(keys), n))
            np.add.at(seen, (place, owner), counts)
            contexts, parent = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            escape = np.where(total > 0, np.log(total + kinds + (total == 0)) - np.log(np.maximum(kinds, 1)), 0.0)
            if order:
                below = self.levels[-1]
                shorter = below[1][np.searchsorted(below[0], keys & np.uint64((1 << 8 * order) - 1))]
            direct = np.log(np.maximum((total + kinds)[parent], 1)) - np.log(np.maximum(seen, 1))
            self.levels.append((keys, np.where(seen > 0, direct, escape[parent] + shorter)))
            self.escapes.append((contexts, escape))
        # Code lengths of whole grams by a hash of their number; a gram that finds its place taken goes the slow way.
        keys = self.levels[ORDER][0]
        self.bits = max(12, int(np.ceil(np.log2(max(len(keys), 1)))) + 3)
        self.place = np.full(1 << self.bits, -1, dtype=np.int32)
        self.place[self._slot(keys)] = np.arange(len(keys))
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.costs = [np.append(column, 0.0).astype(np.float32) for column in self.levels[ORDER][1].T]

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.intp)

    def _slow(self, grams: np.ndarray) -> np.ndarray:
        out = np.zeros((len(grams), len(self.langs)))
        left = np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            keys, costs = self.levels[order]
            part = grams[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            hit = keys[at] == part
            out[left[hit]] += costs[at[hit]]
            left, part = left[~hit], part[~hit] >> np.uint64(8)
            contexts, escape = self.escapes[order]
            at = np.minimum(np.searchsorted(contexts, part), len(contexts) - 1)
            known = contexts[at] == part
            out[left[known]] += escape[at[known]]
        out[left] += np.log(256.0)
        return out

    def code_lengths(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Nats that each text takes in each language."""
        grams = _grams(_plain(raw), offsets)
        at = self.place[self._slot(grams)]
        at[self.keys[at] != grams] = -1
        missing = np.flatnonzero(at < 0)
        out = np.zeros((len(offsets) - 1, len(self.langs)))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            extra = self._slow(grams[missing])
            rows = np.searchsorted(offsets, missing, side="right") - 1
            for k, costs in enumerate(self.costs):
                out[full, k] = np.add.reduceat(costs[at], offsets[full], dtype=np.float64)
                out[:, k] += np.bincount(rows, extra[:, k], len(out))
        return out


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ContextTrees:
    """Trees from rows with ``text`` and a non-null ``lang``.

    The rows of each language are sampled down to about ``sample_documents``, so what reaches the
    driver, the distinct five-byte strings of the sample with their counts, stays small.
    """
    labelled = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).filter("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, sample_documents / n) for lang, n in sizes.items()}
    sample = labelled.sampleBy("lang", shares, seed=11) if sizes else labelled
    grams = stored(sample.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toArrow()
    langs = sorted(set(grams["lang"].unique().to_pylist()))
    owner = np.searchsorted(np.array(langs, dtype=object), np.array(grams["lang"].to_pylist(), dtype=object)) if langs else np.zeros(0, np.int64)
    return ContextTrees(langs, owner, grams["gram"].to_numpy().view(np.uint64), grams["n"].to_numpy())


def predict_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Language of every document: (doc_id, lang_pred, score).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows are judged
    each. ``score`` is the probability of the language given equal chances before the text, with
    the evidence of each byte weighted by a tenth, as bytes of a word depend on each other. A null
    text, or one without a letter, is ``und`` with score 0; so are all texts if there are no trees.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            readable = np.array(batch.column("readable").to_pylist(), dtype=bool)
            names, scores = np.full(batch.num_rows, "und", dtype=object), np.zeros(batch.num_rows)
            for first, end, raw, offsets in blocks(batch.column("text")):
                if trees.langs:
                    nats = trees.code_lengths(raw, offsets)
                    best = nats.argmin(axis=1)
                    names[first:end] = np.array(trees.langs, dtype=object)[best]
                    scores[first:end] = 1 / np.exp((nats.min(axis=1, keepdims=True) - nats) / 10).sum(axis=1)
            names[~readable], scores[~readable] = "und", 0.0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    readable = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("readable")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), readable).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
