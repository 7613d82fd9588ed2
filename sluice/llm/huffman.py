"""Canonical Huffman coding of ids with bounded code lengths, in blocks that decode on their own.

The code lengths alone define the code: symbols get consecutive code words by length, then by id. A
block's code words lie one after the other, first bit highest. Every ``EVERY`` ids the block keeps
the place of the next bit (a checkpoint), so decoding reads all those stretches side by side, each
step one look into a table for as many ids as there are stretches.
"""

from __future__ import annotations

import numpy as np

#: Ids from one checkpoint to the next.
EVERY = 256
#: Usual bound of the code lengths; the decoding table has two to this power entries.
LONGEST = 18


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code word, 0 for symbols that don't occur: the least total within ``longest`` bits.

    Package-merge: pair up the cheapest items of one level, and merge these packages with the symbols
    for the next. A symbol's length is how many levels' cheapest items it is among. With more symbols
    than ``longest`` bits can tell apart the bound is raised as far as needed.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64) if counts.sum() >= 2**62 else counts[used].astype(np.int64)
    levels, packages = [], weights[:0]
    for _ in range(longest):
        items = np.concatenate((weights, packages))
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        items = items[order]
        packages = items[0 : len(items) // 2 * 2 : 2] + items[1::2][: len(items) // 2]
    taken = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        lengths[used[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """The canonical code word of each symbol."""
    words = np.zeros(len(lengths), dtype=np.uint64)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    if len(used):
        longest = int(lengths[used[-1]])
        # Each code word takes its share of the table of all words of the greatest length.
        share = np.uint64(1) << (np.uint64(longest) - lengths[used].astype(np.uint64))
        words[used] = (np.cumsum(share) - share) >> (np.uint64(longest) - lengths[used].astype(np.uint64))
    return words


class Encoder:
    """Packs ids into blocks."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.words = lengths.astype(np.int64), code_words(lengths)

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The code words of ``ids`` and the block's checkpoints, the bit offsets of every 256th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        total = int(ends[-1]) if len(ids) else 0
        # A code word touches at most two 32-bit words. Their bits don't overlap, so sums put them together.
        placed = self.words[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
        at, n = starts >> 5, (total >> 5) + 2
        high = np.bincount(at, (placed >> np.uint64(32)).astype(np.float64), n)
        low = np.bincount(at + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        packed = (high + low).astype(np.uint32).astype(">u4").tobytes()[: (total + 7) // 8]
        return packed, starts[::EVERY].astype("<u8").tobytes()


class Decoder:
    """Reads blocks with a table that maps the next bits to an id and the length of its code word."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        self.longest = int(lengths.max()) if len(used) else 1
        share = 1 << (self.longest - lengths[used].astype(np.int64))
        self.ids = np.zeros(1 << self.longest, dtype=np.uint32)
        self.sizes = np.ones(1 << self.longest, dtype=np.int64)
        self.ids[: share.sum()] = np.repeat(used, share)
        self.sizes[: share.sum()] = np.repeat(lengths[used], share)

    def unpack(self, packed: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        words = np.frombuffer(packed + bytes(12 - len(packed) % 4), dtype=">u4").astype(np.uint64)
        at = np.frombuffer(checkpoints, dtype="<u8").astype(np.int64)
        out = np.zeros((EVERY, len(at)), dtype=np.uint32)
        keep, last = np.uint64((1 << self.longest) - 1), len(words) - 2
        for step in range(min(EVERY, count)):
            word = np.minimum(at >> 5, last)  # the last stretch may end early and then reads on without effect
            bits = (words[word] << np.uint64(32)) | words[word + 1]
            entry = ((bits >> (64 - self.longest - (at & 31)).astype(np.uint64)) & keep).astype(np.int64)
            out[step] = self.ids[entry]
            at = at + self.sizes[entry]
        return out.T.reshape(-1)[:count]
