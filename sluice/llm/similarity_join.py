"""Exact set-similarity join of texts on their word shingles, by partitioning the shingle universe.

Two sets whose Jaccard similarity reaches the threshold differ in at most ``h`` shingles, a number
that follows from their sizes. Hash the shingles into segments: if the segments outnumber ``h``,
at least one holds the same subset in both sets. A segment that is also indexed by its subsets with
one shingle left out tolerates one difference more, so fewer and longer segments do. Texts that
share an entry of this index are candidates, and every link is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.graph import connected_components
from sluice.llm.storage import stored
from sluice.llm.textbytes import blocks, mix, shingle_hashes, slices, word_hashes, word_spans

#: Ratio of one size band's upper bound to the next: wide enough that few sets lie in reach of two bands.
BAND_RATIO = 1.35
#: How often two unrelated texts that have a shingle's segment in common agree on one more shingle.
CHANCE = 0.05
#: Words of 64 bits in the parity sketch that rules out most false candidates before verification.
SKETCH_WORDS = 8
#: Most rows of two numbers that are broadcast to a join; larger tables are exchanged.
BROADCAST_ROWS = 2_000_000


def band_bounds(largest: int) -> np.ndarray:
    """Lower bounds of the size bands up to past ``largest``."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * BAND_RATIO)))
    return np.array([*bounds, max(bounds[-1] + 1, int(bounds[-1] * BAND_RATIO))])


@cache
def allocate(upper: int, threshold: int, rows: int) -> tuple[int, int]:
    """How many segments a size band gets, and how many of them are indexed with one-deletion subsets.

    ``k`` segments with deletions stand for two differences each, so ``h + 1 - k`` segments are
    enough. The cost of an allocation is the entries it writes for a set plus the chance
    candidates it is expected to meet among ``rows`` sets: the share of sets agreeing on a segment
    by chance falls by the factor ``CHANCE`` with each shingle in it.
    """
    h = 2 * upper * (100 - threshold) // (100 + threshold)
    costs = []
    for k in range((h + 1) // 2 + 1):
        segments = h + 1 - k
        length = upper / segments
        costs.append((segments + k * length + rows * segments * CHANCE ** min(length, 200), k))
    k = min(costs)[1]
    return h + 1 - k, k


def index_entries(tokens: np.ndarray, threshold: int, rows: int, bounds: np.ndarray) -> np.ndarray:
    """The index entries of one set: hashes of its segment subsets, in every band where partners can lie."""
    size = len(tokens)
    if not size:
        return np.zeros(0, np.uint64)
    own = int(np.searchsorted(bounds, size, side="right")) - 1
    reach = int(np.searchsorted(bounds * threshold, size * 100, side="right"))  # bands that start within reach
    out = []
    for band in range(own, max(own + 1, reach)):
        segments, deletions = allocate(int(bounds[band + 1]) - 1, threshold, rows)
        segment = (tokens % np.uint64(segments)).astype(np.int64)
        low = np.bincount(segment, (tokens & np.uint64(0xFFFFFFFF)).astype(np.float64), segments).astype(np.uint64)
        high = np.bincount(segment, (tokens >> np.uint64(32)).astype(np.float64), segments).astype(np.uint64)
        total = low + (high << np.uint64(32))
        seed = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band * 1_000_003 + 1))
        out.append(mix(total ^ seed))
        if deletions:
            near = segment < deletions
            out.append(mix((total[segment[near]] - tokens[near]) ^ seed[segment[near]]))
    return np.unique(np.concatenate(out))


def _sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, end, data, offsets in blocks(column):
        starts, ends = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        cuts = np.searchsorted(starts, offsets)
        for row in range(end - first):
            tokens = np.sort(shingle_hashes(words[cuts[row] : cuts[row + 1]], shingle))
            yield tokens[np.concatenate(([True], tokens[1:] != tokens[:-1]))] if len(tokens) else tokens


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(_signed(np.concatenate([*parts, np.zeros(0, np.uint64)]))))


def sampled(tokens: np.ndarray, threshold: int) -> np.ndarray:
    """A fixed share of all shingles, by hash: well above the share that linked sets may differ in."""
    return tokens[tokens % np.uint64(max(1, 60 // (100 - threshold) if threshold < 100 else 60)) == 0]


def parities(tokens: np.ndarray, words: int) -> np.ndarray:
    """A sketch of ``words`` times 64 bits: each bit tells whether an odd number of the set's shingles falls on it."""
    slots = (tokens >> np.uint64(33)) % np.uint64(64 * words)
    odd = np.bincount(slots.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def outline_words(size: int) -> int:
    """Words of the long sketch: the power of two that gives each of ``size`` shingles a bit or more."""
    return 1 << max(0, (size - 1) // 64).bit_length()


def _describe(shingle: int, threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, ids, sketches, outlines, samples = [], [], [], [], []
            for tokens in _sets(batch.column("text"), shingle):
                sizes.append(len(tokens))
                ids.append((tokens.sum(dtype=np.uint64), mix(tokens).sum(dtype=np.uint64)))
                sketches.append(parities(tokens, SKETCH_WORDS))
                outlines.append(parities(tokens, outline_words(len(tokens))))
                samples.append(sampled(tokens, threshold))
            ids = np.array(ids, dtype=np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(_signed(np.ascontiguousarray(ids[:, 0]))),
                 pa.array(_signed(np.ascontiguousarray(ids[:, 1]))), _list_array(sketches), _list_array(outlines), _list_array(samples)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "outline", "sample"])

    return run


def _index(shingle: int, threshold: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = band_bounds(1 << 34)
        for batch in slices(batches):
            entries = [index_entries(tokens, threshold, rows, bounds) for tokens in _sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _list_array(entries)], names=["id", "entries"])

    return run


def _tokens(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _list_array(list(_sets(batch.column("text"), shingle)))], names=["id", "tokens"])

    return run


def _plausible(left: str, right: str, threshold: int) -> F.Column:
    """False only where the sketches prove too many differences: each differing shingle flips one bit."""
    flips = sum((F.bit_count(F.col(f"{left}.sketch")[i].bitwiseXOR(F.col(f"{right}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return flips * (100 + threshold) <= (F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")) * (100 - threshold)


def _xor(left: F.Column, right: F.Column) -> F.Column:
    return F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))


def _halved(outline: F.Column) -> F.Column:
    """The outline the set would have at half the length: bits half a length apart fall together."""
    half = (F.size(outline) / 2).cast("int")
    return _xor(F.slice(outline, F.lit(1), half), F.slice(outline, half + 1, half))


def close_pairs(pairs: DataFrame, sizes: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose outlines allow a link; outlines of lengths more than one step apart prove nothing."""
    left = sizes.select(F.col("id").alias("a"), F.col("n_shingles").alias("n"), F.col("outline").alias("x"))
    right = sizes.select(F.col("id").alias("b"), F.col("n_shingles").alias("m"), F.col("outline").alias("y"))
    x, y = F.col("x"), F.col("y")
    differing = (F.when(F.size(x) == F.size(y), _xor(x, y)).when(F.size(x) == 2 * F.size(y), _xor(_halved(x), y))
                 .when(2 * F.size(x) == F.size(y), _xor(x, _halved(y))).otherwise(F.array().cast("array<bigint>")))
    flips = F.aggregate(differing, F.lit(0), lambda total, word: total + F.bit_count(word))
    return pairs.join(left, "a").join(right, "b").filter(flips * (100 + threshold) <= (F.col("n") + F.col("m")) * (100 - threshold)).select("a", "b")


def _sized(rows: DataFrame) -> DataFrame:
    """``rows``, stored, and marked for broadcast if they are few enough."""
    rows = stored(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _verified(pairs: DataFrame, sizes: DataFrame, docs: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach the threshold.

    A pair carries a whole set through the join, so the outlines, a 64th of that, first rule out what they can.
    """
    pairs = stored(close_pairs(pairs, sizes, threshold))
    wanted = _sized(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_tokens(shingle), "id long, tokens array<long>"))
    left, right = sets.select(F.col("id").alias("a"), F.col("tokens").alias("x")), sets.select(F.col("id").alias("b"), F.col("tokens").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").withColumn("both", both).filter(
        F.col("both") * 100 >= (F.size("x") + F.size("y") - F.col("both")) * threshold).select("a", "b")


def jaccard_components(docs: DataFrame, shingle: int = 3, threshold: int = 90) -> DataFrame:
    """Group documents that similarity links connect: (doc_id, n_shingles, component_id).

    ``docs`` has a unique integer ``doc_id`` and ``text``; other columns are ignored. Words are
    split at ASCII white space and A-Z is lower-cased. Two documents link when their sets of
    distinct ``shingle``-word runs have a Jaccard similarity of ``threshold`` percent or more.
    A text with fewer words is one run; a null or empty text, or one without words, links with
    nothing and is its own component. ``component_id`` is the smallest ``doc_id`` in reach.

    Documents with equal sets are one class, joined through its smallest id. A class with more
    shingles of its own than a linked set may lack is done; a sample of the shingles is enough to tell
    that for most texts, and only the others are indexed. Within an index entry
    the classes first link to the entry's smallest id. Only entries whose members still lie in
    different components are compared pair by pair, and a pair leaves that join only if the
    sketches allow a link. So copies never expand into pairs, however many there are.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    described = stored(docs.mapInArrow(
        _describe(shingle, threshold),
        "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, outline array<long>, sample array<long>"))
    classes = stored(described.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("id")))
    first = described.withColumnRenamed("doc_id", "id").join(_sized(classes.select("id")), "id", "left_semi")
    single = first.select("id", F.explode("sample").alias("token")).groupBy("token").agg(F.min("id").alias("id"), F.max("id").alias("last")).filter("id = last")
    single = single.groupBy("id").agg(F.count(F.lit(1)).alias("single"))
    first = first.join(single, "id", "left").filter(F.coalesce("single", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - threshold))
    outlined = stored(first.select("id", "n_shingles", "sketch", "outline"))
    sizes = outlined.drop("outline")
    searched = docs.join(_sized(sizes.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
    index = searched.mapInArrow(_index(shingle, threshold, sizes.count()), "id long, entries array<long>").select("id", F.explode("entries").alias("entry"))
    index = stored(index)
    hubs = index.groupBy("entry").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last").drop("last")
    shared = stored(index.join(_sized(hubs), "entry"))

    near = shared.filter("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    near = near.join(sizes.alias("x"), F.col("a") == F.col("x.id")).join(sizes.alias("y"), F.col("b") == F.col("y.id"))
    links = stored(_verified(stored(near.filter(_plausible("x", "y", threshold)).select("a", "b")), outlined, docs, shingle, threshold))
    found = connected_components(links)

    labelled = shared.select("entry", "id").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = labelled.groupBy("entry").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo != hi").select("entry")
    members = stored(labelled.join(apart, "entry").join(sizes, "id"))
    rest = members.alias("x").join(members.alias("y"), (F.col("x.entry") == F.col("y.entry")) & (F.col("x.id") < F.col("y.id"))
                                   & (F.col("x.component") != F.col("y.component")) & _plausible("x", "y", threshold))
    rest = stored(rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    more = stored(_verified(rest, outlined, docs, shingle, threshold))
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    labels = classes.join(found, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    return described.select("doc_id", "n_shingles", "set_a", "set_b").join(labels, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
