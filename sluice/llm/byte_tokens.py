"""Token ids of whole texts under a byte-level tokenizer file, with each distinct piece of text encoded once.

A byte-level tokenizer first splits a text into words, numbers, punctuation and white space, and no
token reaches across such a split. So a text can be cut at places that are surely splits, and equal
pieces have equal ids wherever they stand. Numpy cuts and compares the pieces of many texts at once;
the tokenizers library encodes the new ones.
"""

from __future__ import annotations

import json

import numpy as np

from sluice.llm.textbytes import SPACE, word_hashes

#: Distinct pieces whose ids a Python worker remembers; beyond that it starts afresh.
REMEMBERED_PIECES = 1_500_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
#: Bytes that surely end no white space character: ASCII other than white space and 0x1C-0x1F.
_SOLID = np.arange(256) < 0x80
_SOLID[[*np.flatnonzero(SPACE), 0x1C, 0x1D, 0x1E, 0x1F]] = False


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each text may be cut: before white space after other text, and before a mark after a letter."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    solid = _SOLID[data]
    # The last byte of a letter such as e-acute is solid too; white space outside ASCII starts with 0xC2 or 0xE1-0xE3.
    two = np.zeros(len(data), dtype=bool)
    two[1:] = (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    solid |= two & (data >= 0x80)
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = (solid[:-1] & SPACE[data[1:]]) | (_LETTER[data[:-1]] & _MARK[data[1:]])
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class TextEncoder:
    """Encodes blocks of texts with the tokenizer whose file content is ``definition``.

    Tokenizers that are not plain byte-level ones, and texts that hold an added token's string, go to
    the library as a whole.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_PIECES):
        from tokenizers import Tokenizer

        settings = json.loads(definition)
        splitter = settings.get("pre_tokenizer") or {}
        self.by_piece = (settings.get("normalizer") is None and settings["model"].get("type") == "BPE" and splitter.get("type") == "ByteLevel"
                         and splitter.get("use_regex", True) and not splitter.get("add_prefix_space", True))
        self.added = [t["content"].encode() for t in settings.get("added_tokens") or []]
        self.tokenizer, self.remembered, self.letters = Tokenizer.from_str(definition), remembered, _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.entries = np.zeros(0, np.int64)
        self.firsts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece. A single word goes straight to the merges, without a new split."""
        out: list = [None] * len(pieces)
        model, rest = self.tokenizer.model, []
        for k, piece in enumerate(pieces):
            word = piece[1:] if piece[0] == " " else piece
            if self.by_piece and word.isalpha():
                symbols = piece.replace(" ", "Ġ") if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
                out[k] = [token.id for token in model.tokenize(symbols)]
            else:
                rest.append(k)
        for k, encoding in zip(rest, self.tokenizer.encode_batch([pieces[k] for k in rest], add_special_tokens=False), strict=True):
            out[k] = encoding.ids
        return out

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids = self._encode(pieces)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for piece in ids for i in piece), np.uint32, int(counts.sum()))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.entries = np.insert(self.entries, at, order + len(self.counts))
        self.firsts = np.concatenate((self.firsts, len(self.ids) + np.cumsum(counts) - counts))
        self.counts, self.ids = np.concatenate((self.counts, counts)), np.concatenate((self.ids, flat))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the offsets of each text's ids."""
        starts = piece_starts(data, offsets) if self.by_piece else offsets[:-1][offsets[:-1] < offsets[1:]]
        raw = data.tobytes()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:  # keep that text in one piece
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                starts = starts[(starts <= offsets[row]) | (starts >= offsets[row + 1])]
                at = raw.find(token, offsets[row + 1])
        ends = np.append(starts[1:], len(data))[: len(starts)]
        distinct, first, piece = np.unique(word_hashes(data, starts, ends, fold_case=False), return_index=True, return_inverse=True)
        if len(self.hashes) > self.remembered:
            self._forget()
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], [raw[starts[i] : ends[i]].decode() for i in first[new]])
        entry = self.entries[np.searchsorted(self.hashes, distinct)][piece]
        counts = self.counts[entry]
        before = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(self.firsts[entry] - before[:-1], counts) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]
