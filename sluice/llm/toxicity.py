"""Toxicity of texts: boosted trees over a few dense measures, with isotonic calibration.

A lexicon is learned from labelled texts: the words, and beginnings of words, that toxic texts use
far more often than chance allows. The measures are how densely a text uses them, how often near the second person,
and its rates of capitals, punctuation and disguised words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.textbytes import blocks, slices, word_hashes

#: About how many labelled documents train the model, and terms in the lexicon at most.
SAMPLE_DOCUMENTS, LEXICON_TERMS = 12_000, 3000

#: Lengths in bytes of the word beginnings that the lexicon also holds, for inflected and compound words.
BEGINNINGS = (5, 7, 9)

#: Words for the person addressed, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "vous", "votre", "ti", "tus", "usted", "ustedes", "vosotros")

MEASURES = ("hits", "density", "evidence", "addressed", "capitals", "punctuation", "disguised", "length")

_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_DISGUISE = np.array([chr(b) in "0134578@$*" for b in range(256)])


def _letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of letters (ASCII letters and all bytes of other scripts)."""
    inside = _LETTER[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    if len(data):
        edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    keep = inside[cuts[:-1]] if len(data) else np.zeros(0, dtype=bool)
    return cuts[:-1][keep], cuts[1:][keep]


def _terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words, then of the beginnings of the longer ones: (positions among the words, hashes)."""
    yield np.arange(len(starts)), word_hashes(data, starts, ends)
    for length in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > length)
        yield longer, word_hashes(data, starts[longer], starts[longer] + length) ^ np.uint64(length)


def _hash_words(words: tuple[str, ...]) -> np.ndarray:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw], dtype=np.int64)
    return np.sort(word_hashes(np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends))


def _used_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, _, data, offsets in blocks(batch.column("text")):
            starts, ends = _letter_words(data, offsets)
            owner = np.searchsorted(offsets, starts, side="right") - 1
            rows, terms = (np.concatenate(x) for x in zip(*((owner[i], h) for i, h in _terms(data, starts, ends)), strict=True))
            order = np.lexsort((rows, terms))
            rows, terms = rows[order], terms[order]
            once = np.ones(len(rows), dtype=bool)
            once[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(terms[once].view(np.int64)), pa.array(toxic[first + rows[once]].astype(np.int64))],
                                             names=["term", "toxic"])


def learn_lexicon(labelled: DataFrame, most: int = LEXICON_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """Terms that mark toxic texts, learned from ``text`` and ``toxic``: sorted hashes and their weights.

    A term is a word or the beginning of a longer one. Its evidence is the log-likelihood ratio of
    its documents against the overall share of toxic ones, which has to outweigh the number of
    terms that were tried. The weight is the logarithm of how many times that share it reaches.
    """
    total, toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = stored(labelled.select("text", "toxic").mapInArrow(_used_terms, "term long, toxic long").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")).filter("t >= 3"))
    base, least = toxic / total, math.log(max(counts.count(), 1)) + 2
    share, clean = F.col("t") / F.col("n"), F.col("n") - F.col("t")
    ratio = F.col("t") * F.log(share / base) + F.when(clean > 0, clean * F.log(clean / F.col("n") / (1 - base))).otherwise(0.0)
    strong = counts.filter(share >= min(0.5, 3 * base)).withColumn("ratio", ratio).filter(F.col("ratio") >= least)
    rows = sorted((r[0] % 2**64, math.log(r[1] / base)) for r in strong.orderBy(F.desc("ratio"), "term").limit(most).select("term", share).collect())
    return np.array([r[0] for r in rows], dtype=np.uint64), np.array([r[1] for r in rows])


def measure(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The measures of every text: (doc_id, one column for each of ``MEASURES``)."""
    person = _hash_words(SECOND_PERSON)
    known, weights = lexicon

    def among(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are wanted, and their places there."""
        if not len(wanted):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
        found = np.flatnonzero(wanted[at] == hashes)
        return found, at[found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = np.zeros((len(MEASURES), batch.num_rows))
            for first, end, data, offsets in blocks(batch.column("text")):
                rows, size = end - first, np.maximum(np.diff(offsets), 1)
                starts, ends = _letter_words(data, offsets)
                owner = np.searchsorted(offsets, starts, side="right") - 1
                words = np.maximum(np.bincount(owner, minlength=rows), 1)
                weight, you = np.zeros(len(starts)), np.zeros(0, np.int64)
                for k, (positions, hashes) in enumerate(_terms(data, starts, ends)):
                    found, place = among(hashes, known)
                    weight[positions[found]] = np.maximum(weight[positions[found]], weights[place])
                    if k == 0:
                        you = among(hashes, person)[0]
                hit = np.flatnonzero(weight)
                hits = np.bincount(owner[hit], minlength=rows)
                near = np.zeros(len(hit), dtype=bool)
                if len(you):
                    for side in (np.searchsorted(you, hit) - 1, np.searchsorted(you, hit)):
                        other = you[np.clip(side, 0, len(you) - 1)]
                        near |= (np.abs(other - hit) <= 5) & (owner[other] == owner[hit])
                inner = np.zeros(len(data), dtype=bool)
                if len(data) > 2:
                    inner[1:-1] = _DISGUISE[data[1:-1]] & _LETTER[data[:-2]] & _LETTER[data[2:]]
                capitals, marks, disguised = (np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
                                              for flags in (_UPPER[data], _MARK[data], inner))
                out[:, first:end] = (
                    np.log1p(hits), 100 * hits / words, np.log1p(np.bincount(owner, weight, rows)),
                    np.bincount(owner[hit[near]], minlength=rows) / np.maximum(hits, 1),
                    capitals / size, marks / size, 100 * disguised / words, np.log1p(size))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in out)], names=["doc_id", *MEASURES])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{m} double" for m in MEASURES))


class ToxicityModel:
    """A trained lexicon, trees and calibration; ``base`` alone scores texts where one class was missing."""

    def __init__(self, lexicon: tuple[np.ndarray, np.ndarray], base: float, trees: GBTClassificationModel | None, calibration: IsotonicRegressionModel | None):
        self.lexicon, self.base, self.trees, self.calibration = lexicon, base, trees, calibration


def _raw_scores(measured: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    features = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(measured)
    return trees.transform(features).withColumn("raw", vector_to_array("probability")[1])


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    About ``sample_documents`` labels are drawn at random. Of their documents one half teaches the
    lexicon, and the trees together with the lexicon's measures learn from the other half, so a
    word that is toxic by chance can't mislead them; a fifth of that half calibrates the trees.
    """
    labels = labels.selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) toxic").filter("toxic in (0, 1)").dropDuplicates(["doc_id"])
    total = labels.count()
    labels = stored(labels.sample(sample_documents / total, seed=5) if total > sample_documents else labels)
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(cast(text as string), '') text")
    sample = stored(texts.join(F.broadcast(labels), "doc_id"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    lexicon = learn_lexicon(sample.filter(part < 5))
    rest = stored(measure(sample.filter(part >= 5), lexicon).join(F.broadcast(labels), "doc_id").withColumn("part", part).coalesce(4))
    base = labels.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    counts = {(r[0], r[1]) for r in rest.groupBy(F.col("part") == 9, "toxic").count().collect()}
    if len(counts) < 4:
        return ToxicityModel(lexicon, base, None, None)
    features = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1, maxBins=64).fit(features.transform(rest.filter("part < 9")))
    held = _raw_scores(rest.filter("part = 9"), trees).withColumn("toxic", F.col("toxic").cast("double"))
    return ToxicityModel(lexicon, base, trees, IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(held))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Calibrated probability that each text is toxic: (doc_id, score).

    A null text counts as empty and is scored like one; repeated rows are scored each. Isotonic
    calibration gives many texts the same value, so a hundredth of the score is the trees' own
    probability, which keeps their order.
    """
    measured = measure(docs, model.lexicon)
    if model.trees is None:
        return measured.select("doc_id", F.least(F.lit(1.0), F.lit(model.base) + F.col("hits") / 2).alias("score"))
    scored = model.calibration.transform(_raw_scores(measured, model.trees))
    return scored.select("doc_id", (F.col("calibrated") * 0.99 + F.col("raw") * 0.01).alias("score"))
