"""Token counts of texts under a byte-pair vocabulary, without making the tokens.

Merging repeatedly joins the adjacent pair of symbols with the lowest rank. Every merge leaves one
symbol less, so the count is the number of initial symbols minus the number of merges. A heap holds
the candidate pairs and a linked list the symbols that are left.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.textbytes import slices
from sluice.llm.vocabulary import Vocabulary, read_vocabulary

#: Distinct words whose counts a Python worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 400_000

_WORD = re.compile("▁*[^▁]+|▁+")


def count_symbols(word: str, ranks: dict[str, float], cost: Callable[[str], int]) -> int:
    """Symbols left of ``word`` after all merges; ``cost`` gives the tokens of a character outside the vocabulary.

    ``ranks`` maps a piece to its rank, the lowest merged first; of equal ranks the leftmost goes first.
    """
    n = len(word)
    if n == 1 or word in ranks and n == 2:
        return 1 if word in ranks else cost(word)
    piece: list[str | None] = list(word)
    following = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        rank = ranks.get(word[i : i + 2])
        if rank is not None:
            heap.append((rank, i, 2))
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, left, length = heapq.heappop(heap)
        right = following[left]
        a = piece[left]
        if a is None or right >= n or len(a) + len(piece[right]) != length:
            continue  # one of the two has been merged since
        joined = a + piece[right]
        piece[left], piece[right] = joined, None
        after = following[right]
        following[left] = after
        merges += 1
        if after < n:
            before[after] = left
            rank = ranks.get(joined + piece[after])
            if rank is not None:
                heapq.heappush(heap, (rank, left, length + len(piece[after])))
        earlier = before[left]
        if earlier >= 0:
            rank = ranks.get(piece[earlier] + joined)
            if rank is not None:
                heapq.heappush(heap, (rank, earlier, len(piece[earlier]) + length))
    extra = sum(cost(p) - 1 for p in piece if p is not None and len(p) == 1 and p not in ranks)
    return n - merges + extra


class TokenCounter:
    """Counts tokens of whole texts, word by word where the vocabulary allows it."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_WORDS):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.counts: dict[str, int] = {}

    def word(self, word: str) -> int:
        count = self.counts.get(word)
        if count is None:
            if len(self.counts) >= self.remembered:
                self.counts.clear()
            count = count_symbols(word, self.vocabulary.ranks, self.vocabulary.fallback_tokens)
            if len(word) <= 64:
                self.counts[word] = count
        return count

    def count(self, text: str) -> int:
        text = self.vocabulary.normalise(text)
        if not text:
            return 0
        words = _WORD.findall(text) if self.vocabulary.splits_at_spaces else [text]
        known = list(map(self.counts.get, words))
        if None in known:
            return sum(self.word(w) if c is None else c for w, c in zip(words, known, strict=True))
        return sum(known)


_counters: dict[str, TokenCounter] = {}


def _shared_counter(key: str, vocabulary: Vocabulary) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that it keeps the words it knows."""
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(vocabulary)
    return _counters[key]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Token counts of every document: (doc_id, n_bytes, n_tokens).

    ``model_path`` names a SentencePiece byte-pair model that every worker can read. No begin, end
    or other special tokens are counted, and such tokens' names inside a text are ordinary text. A
    null or empty text has no bytes and no tokens. ``docs`` needs ``doc_id`` and ``text``; repeated
    rows are counted each, other columns are ignored.
    """
    vocabulary = read_vocabulary(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _shared_counter(model_path, vocabulary)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([counter.count(t) for t in texts], pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
