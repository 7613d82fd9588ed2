"""Archives of token ids: documents in order, Huffman-coded with one code for the whole archive.

An archive is a folder of two tables. ``code`` has the bits of each id's code word. In ``blocks``
every row is a block: whole documents with their ids and lengths, the packed ids, and checkpoints.
Blocks decode without each other, and a filter on ``first_doc`` and ``last_doc`` skips those that
aren't needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import huffman
from sluice.llm.byte_tokens import TextEncoder
from sluice.llm.storage import stored
from sluice.llm.textbytes import blocks, slices

#: A block is closed at the end of the document with which it reaches this many ids.
BLOCK_IDS = 1 << 17

_BLOCK = ("part long, first long, n_ids long, first_doc long, last_doc long, doc_ids array<long>, lengths array<long>, "
          "packed binary, checkpoints binary")


def _binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * values.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


_encoders: dict[int, TextEncoder] = {}


def _shared_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that it keeps the pieces it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def _encode(definition: str, end_id: int, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _shared_encoder(definition)
        for batch in slices(batches):
            for first, end, data, offsets in blocks(batch.column("text")):
                ids, bounds = encoder.encode(data, offsets)
                ids = np.insert(ids.astype(width), bounds[1:], end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), _binary_array(ids, bounds + np.arange(len(bounds)))],
                    names=["doc_id", "ids"])

    return run


def _count(width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            counts = np.bincount(_joined(batch.column("ids"), width)[0])
            if len(counts) > len(total):
                total, counts = counts, total
            total[: len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    return run


def _joined(column: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ids, and how many each row has."""
    rows = [np.frombuffer(row.as_buffer(), dtype=width) for row in column]
    return np.concatenate([np.zeros(0, width), *rows]), np.array([len(r) for r in rows], dtype=np.int64)


def _pack(lengths: np.ndarray, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, first = huffman.Encoder(lengths), TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        rows: list[np.ndarray] = []
        waiting = 0

        def block() -> pa.RecordBatch:
            ids, sizes = np.concatenate(rows), [len(r) for r in rows]
            packed, checkpoints = coder.pack(ids)
            values = [part, first, len(ids), docs[0], docs[-1], docs[:], sizes, packed, checkpoints]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, values, strict=True))], schema=schema)

        schema = pa.schema([*((n, pa.int64()) for n in ("part", "first", "n_ids", "first_doc", "last_doc")), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int64())), ("packed", pa.binary()), ("checkpoints", pa.binary())])
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                docs.append(doc_id)
                rows.append(np.frombuffer(ids.as_buffer(), dtype=width))
                waiting += len(rows[-1])
                if waiting >= BLOCK_IDS:
                    yield block()
                    first, waiting = first + waiting, 0
                    docs.clear()
                    rows.clear()
        if rows:
            yield block()

    return run


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts and write their ids to a new archive at ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` names a tokenizer file of the tokenizers library. Special tokens' strings inside
    texts are encoded as the library does by default; none are added but ``end_id`` after each text.
    A null or empty text has that id only. ``docs`` needs an integer ``doc_id`` and ``text``; other
    columns are ignored. Rows without a ``doc_id`` come first; equal ids keep all their rows, in the
    order of their token ids. The documents are encoded once and shuffled once, as packed ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    from tokenizers import Tokenizer

    width = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    encoded = stored(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _encode(definition, end_id, width), "doc_id long, ids binary"), "token-ids")
    # The counts have a row for each id of the vocabulary at most.
    counts = encoded.select("ids").mapInArrow(_count(width), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    by_id[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    lengths = huffman.code_lengths(by_id)
    code = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(code, "id long, bits int").coalesce(1).write.parquet(os.path.join(path, "code"))
    ordered = encoded.repartitionByRange("doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(_pack(lengths, width), _BLOCK).write.parquet(os.path.join(path, "blocks"))


def _unpack(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = huffman.Decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoder.unpack(row["packed"], row["checkpoints"], row["n_ids"])
                bounds = np.concatenate(([0], np.cumsum(row["lengths"])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + bounds[:-1]), _binary_array(ids.astype("<u4"), bounds)],
                    names=["doc_id", "start", "ids"])

    return run


def read_archive(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """The documents of an archive: (doc_id, start, ids).

    ``ids`` are packed little-endian unsigned 32-bit integers, ``start`` is the number of ids of all
    documents before this one in the archive. With ``first_doc`` or ``last_doc`` only the documents in
    that range are read, and only the blocks that hold some.
    """
    code = spark.read.schema("id long, bits int").parquet(os.path.join(path, "code")).toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, dtype=np.uint8)
    lengths[code["id"].to_numpy(np.int64)] = code["bits"]
    stored_blocks = spark.read.schema(_BLOCK).parquet(os.path.join(path, "blocks"))
    # One row for each task that wrote blocks.
    parts = stored_blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        F.col("part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    wanted, rows = stored_blocks, F.lit(True)
    if first_doc is not None:
        wanted, rows = wanted.filter(F.col("last_doc") >= first_doc), rows & (F.col("doc_id") >= first_doc)
    if last_doc is not None:
        wanted = wanted.filter(F.coalesce("first_doc", F.lit(last_doc)) <= last_doc)
        rows = rows & (F.col("doc_id") <= last_doc)
    placed = wanted.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("first")).alias("start"), "n_ids", "doc_ids", "lengths", "packed", "checkpoints")
    return placed.mapInArrow(_unpack(lengths), "doc_id long, start long, ids binary").filter(rows)
