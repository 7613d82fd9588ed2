"""Mine phrases: runs of words that stand together more often than their parts do alone.

Every word opens one window of the longest length, padded where its piece of text ends. Counting
these windows is enough: a shorter phrase opens as many windows as it occurs, so a rollup over the
window's columns sums its count from the longer ones.

A phrase can't be frequent if some part of it is rare. So words, pairs and triples are counted first,
as single numbers, each only where its own parts are frequent, and windows end before a word that
would make them rare. Few distinct windows remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.textbytes import LOWER, blocks, mix, slices, word_hashes, word_spans

#: Most words in a phrase.
LONGEST = 4
#: Size of the filters for frequent runs and wanted words, in bits as a power of two. A filter lets some others pass; that costs time, not results.
FILTER_BITS = 25

_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_SEPARATOR = _BREAK | np.isin(np.arange(256), [0x20, 0x09])
_WORDS = [f"w{k}" for k in range(LONGEST)]
_PAD = 0  # the hash of no word


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: languages, the language of each word, words, whether the next word follows, bytes and spans."""
    langs = batch.column("lang").dictionary_encode()
    names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
    for first, end, data, offsets in blocks(batch.column("text")):
        starts, ends = word_spans(data, offsets, _SEPARATOR)
        words = word_hashes(data, starts, ends) | np.uint64(1)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        pieces = np.cumsum(_BREAK[data])[starts] if len(starts) else starts
        follows = np.zeros(len(starts), dtype=bool)
        follows[:-1] = (rows[1:] == rows[:-1]) & (pieces[1:] == pieces[:-1])
        yield names, codes[first:end][rows], words, follows, data, np.stack((starts, ends))


def _seeds(names: list[str]) -> np.ndarray:
    """A number for each language, from its name alone."""
    return np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in names], dtype=np.uint64)


def _ahead(values: np.ndarray, steps: int) -> np.ndarray:
    """The value ``steps`` places further on, 0 past the end."""
    return np.concatenate((values[steps:], np.zeros(min(steps, len(values)), values.dtype)))


def _runs(names: list[str], langs: np.ndarray, words: np.ndarray, follows: np.ndarray, filters: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two words and so on, up to one more than there are filters: a key of the run
    that opens at each word, and whether it can be frequent. It can't if a shorter run inside it is not."""
    key, possible, out = mix(words ^ mix(_seeds(names))[langs]), np.ones(len(words), dtype=bool), []
    for size in range(1, len(filters) + 2):
        if size > 1:
            key = mix(key + _ahead(words, size - 1))
            possible = possible & _ahead(possible, 1) & follows
        if size <= len(filters):
            possible = possible & _passes(key, filters[size - 1])
        out.append((key, possible))
    return out


def _run_counts(filters: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for names, langs, words, follows, _, _ in _texts(batch):
                if len(words):
                    key, possible = _runs(names, langs, words, follows, filters)[-1]
                    keys, counts = np.unique(key[possible], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    return run


def _passes(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the filter ``bits`` lets each key pass."""
    place = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


def _filter(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets all values of the long column ``key`` pass."""
    place = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = keys.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")).groupBy(
        "word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _windows(filters: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for names, langs, words, follows, _, _ in _texts(batch):
                if not len(words):
                    continue
                runs = _runs(names, langs, words, follows, filters)
                columns = [np.where(possible, _ahead(words, k), np.uint64(_PAD)) for k, (_, possible) in enumerate(runs)]
                key = mix(_seeds(names))[langs]
                for column in columns:
                    key = mix(key + column)
                _, first, counts = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()).take(pa.array(langs[first])), *(pa.array(c[first].view(np.int64)) for c in columns), pa.array(counts)],
                    names=["lang", *_WORDS, "n"])

    return run


def _spellings(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for _, _, words, _, data, spans in _texts(batch):
                hits = np.flatnonzero(_passes(words >> np.uint64(1), wanted))
                keys, first = np.unique(words[hits], return_index=True)
                raw = LOWER[data].tobytes()
                texts = [raw[a:b].decode() for a, b in spans[:, hits[first]].T]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(texts, pa.string())], names=["word", "spelling"])

    return run


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """Occurrences of all phrases of up to four words that occur ``least`` times: (lang, w0..w3, words, f).

    ``w0`` to ``w3`` are hashes of the words, 0 past the phrase's end, and ``words`` is their number.
    The row with 0 words has the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    filters: list[np.ndarray] = []
    for _ in range(LONGEST - 1):
        runs = texts.mapInArrow(_run_counts(filters), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        filters = [*filters, _filter(runs.filter(F.col("n") >= least))]
    windows = texts.mapInArrow(_windows(filters), "lang string, w0 long, w1 long, w2 long, w3 long, n long")
    counted = windows.groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))
    # grouping_id has a bit for each column that was summed over, so its bits tell a phrase's length.
    sums = counted.rollup("lang", *_WORDS).agg(F.sum("n").alias("f"), (F.lit(LONGEST) - F.bit_count(F.grouping_id())).alias("words"))
    last = F.element_at(F.array(F.lit(1), *_WORDS), F.greatest(F.col("words"), F.lit(0)) + 1)
    return sums.filter((F.col("words") >= 0) & (last != _PAD) & ((F.col("words") == 0) | (F.col("f") >= least))).select(
        "lang", *[F.coalesce(w, F.lit(_PAD)).alias(w) for w in _WORDS], F.col("words").cast("int").alias("words"), "f")


def _part(first: Column, size: Column) -> Column:
    """The words of a phrase from ``first``, ``size`` of them, padded to the full length."""
    words = F.slice(F.array(*_WORDS), first + 1, size)
    return F.concat(words, F.array_repeat(F.lit(_PAD).cast("long"), LONGEST - size))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` needs ``text`` and ``lang``; other columns are ignored, a null language is ``und``. A-Z is
    lower-cased. Texts are split into pieces at ``. , ; : ! ?`` and line ends, and those into words at
    spaces and tabs; no phrase reaches across pieces. Candidates have two to four words and occur
    ``least`` times or more (``a``). Cut in two, with counts ``l`` and ``r`` of its parts, a phrase
    scores floor(2000000 * a / (l + r)); the cut with the lowest score counts, the first of equal ones.
    A candidate drops out if it lies inside a longer one that occurs at least 80 percent as often.
    ``n`` is the number of words in the language. Ranks go by score, then ``a``, then the phrase's
    bytes. Null or empty texts add nothing, repeated rows count each.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    totals = counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.filter("words > 0").select("lang", "words", F.array(*_WORDS).alias("phrase"), "f")
    parts = phrases.select("lang", F.col("phrase").alias("part"), "f")
    candidates = counts.filter("words > 1")

    cuts = candidates.select("lang", F.array(*_WORDS).alias("phrase"), F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"),
                             *_WORDS, "words")
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.lit(0), F.col("cut")).alias("head"), _part(F.col("cut"), F.col("words") - F.col("cut")).alias("tail"))
    halves = cuts.join(parts.select("lang", F.col("part").alias("head"), F.col("f").alias("l")), ["lang", "head"]).join(
        parts.select("lang", F.col("part").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    score = F.expr("cast(a as decimal(28, 0)) * 2000000 div (cast(l as decimal(28, 0)) + r)").alias("score")
    scored = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("worst"))

    inner = candidates.filter("words > 2").select("lang", "f", "words", *_WORDS, F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("words") - F.col("size"))))
    longer = inner.select("lang", _part(F.col("at"), F.col("size")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter("longer is null or cast(longer as decimal(28, 0)) * 100 < cast(a as decimal(28, 0)) * 80")
    kept = kept.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")

    # Ties at the last rank stay until the words themselves can settle them.
    order = [F.desc("score"), F.desc("a")]
    best = stored(kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= top).drop("place"), "phrases")
    words = best.select("lang", "phrase", F.posexplode("phrase").alias("at", "word")).filter(F.col("word") != _PAD)
    wanted = _filter(words.select(F.shiftrightunsigned("word", 1).alias("key")).distinct())
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    spelled = texts.mapInArrow(_spellings(wanted), "word long, spelling string").groupBy("word").agg(
        F.min("spelling").alias("spelling"))
    named = words.join(spelled, "word").groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("at", "spelling"))).alias("parts"))
    result = best.join(named, ["lang", "phrase"]).join(totals, "lang").withColumn("phrase", F.array_join("parts.spelling", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return result.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
