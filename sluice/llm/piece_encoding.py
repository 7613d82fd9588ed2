"""Encode texts into SentencePiece ids with the source bytes of every piece, and decode ids.

A text is normalised by the longest matching keys of the model's character map, and every
normalised byte remembers the source byte it comes from. The pieces of the normalised text then
project to spans of the original one.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.textbytes import slices
from sluice.llm.vocabulary import Vocabulary, read_vocabulary

#: Distinct words whose ids a Python worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 300_000

_WORD = re.compile("▁*[^▁]+|▁+")


class PieceEncoder:
    """Encodes whole texts; equal words are segmented once."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_WORDS):
        from sentencepiece import SentencePieceProcessor

        self.vocabulary, self.remembered = vocabulary, remembered
        self.processor = SentencePieceProcessor(model_proto=vocabulary.model)
        self.ids: dict[str, bytes] = {}
        # Every piece covers its own bytes of the normalised text; a byte token covers one.
        self.widths = np.array([1 if t == 6 else len(p.encode()) if t == 1 else 0
                                for p, t in zip(vocabulary.pieces, vocabulary.types, strict=True)], dtype=np.int64)

    def _segment(self, words: list[str]) -> None:
        for word, ids in zip(words, self.processor.encode(words, num_threads=1), strict=True):
            self.ids[word] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text, without begin and end."""
        text = self.vocabulary.normalise(text)
        words = _WORD.findall(text) if self.vocabulary.splits_at_spaces else [text] if text else []
        if len(self.ids) > self.remembered:
            self.ids.clear()
        new = set(words).difference(self.ids)
        if new:
            self._segment(list(new))
        return np.frombuffer(b"".join(map(self.ids.__getitem__, words)), dtype="<u4")

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end source byte of every piece."""
        _, origin = self.vocabulary.align(text.encode())
        ends = np.cumsum(self.widths[ids])
        return origin[ends - self.widths[ids]], origin[ends]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every text: (doc_id, ids, starts, ends, decoded).

    ``ids``, ``starts`` and ``ends`` are packed little-endian unsigned 32-bit integers: the ids with
    the begin and end token, and the span of each in the bytes of the text (empty at the text's
    ends for those two). ``decoded`` is the text that the ids give back. A null text counts as
    empty and has the begin and end token only. ``docs`` needs ``doc_id`` and ``text``; repeated
    rows are encoded each, other columns are ignored.
    """
    vocabulary = read_vocabulary(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary)
        for batch in slices(batches):
            out: list[list] = [[], [], [], []]
            for text in batch.column("text").to_pylist():
                text = text or ""
                ids = encoder.encode(text)
                starts, ends = encoder.spans(text, ids)
                size = len(text.encode())
                whole = np.concatenate(([vocabulary.begin], ids, [vocabulary.end])).astype("<u4")
                out[0].append(whole.tobytes())
                out[1].append(np.concatenate(([0], starts, [size])).astype("<u4").tobytes())
                out[2].append(np.concatenate(([0], ends, [size])).astype("<u4").tobytes())
                out[3].append(vocabulary.decode(whole))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.binary()) for x in out[:3]), pa.array(out[3], pa.string())],
                names=["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        run, "doc_id long, ids binary, starts binary, ends binary, decoded string")
