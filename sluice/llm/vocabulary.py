"""SentencePiece byte-pair models: their pieces, normalisation with source alignment, and decoding."""

from __future__ import annotations

import codecs
from dataclasses import dataclass, field

import numpy as np

SPACE_MARK = "▁"
_MARK = SPACE_MARK.encode()
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def _one_byte_each(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _one_byte_each)


class CharacterMap:
    """The compiled character map of a model: a double-array trie from byte strings to their replacements.

    The blob holds the size of the trie in bytes, the trie's 32-bit units, and the replacements,
    each ended by a zero byte. A unit holds a label, an offset to its children and whether a key
    ends there.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, dtype="<u4", count=size // 4, offset=4).tolist()
        self.replacements = blob[4 + size :]
        self.known: dict[bytes, tuple[int, bytes]] = {}

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes]:
        """Bytes that the longest key at ``start`` covers (0: none), and what replaces them."""
        units = self.units
        at, found, length = self._offset(units[0]), -1, 0
        for i in range(start, len(text)):
            at ^= text[i]
            if at >= len(units) or units[at] & 0x800000FF != text[i]:
                break
            unit = units[at]
            at ^= self._offset(unit)
            if unit & 0x100:
                found, length = units[at] & 0x7FFFFFFF, i + 1 - start
        return (length, self.replacements[found : self.replacements.index(b"\0", found)]) if length else (0, b"")


@dataclass
class Vocabulary:
    """A byte-pair model with byte fallback, as read by :func:`read_vocabulary`."""

    model: bytes
    pieces: list[str]
    ranks: dict[str, float]
    types: np.ndarray
    begin: int
    end: int
    character_map: bytes
    add_prefix: bool
    squeeze_spaces: bool
    splits_at_spaces: bool
    surfaces: list[bytes] = field(default_factory=list)

    def fallback_tokens(self, character: str) -> int:
        """Byte tokens that stand for a character outside the vocabulary."""
        return len(character.encode())

    def normalise(self, text: str) -> str:
        """The text that is split into pieces."""
        if not self.character_map and not self.squeeze_spaces:
            return (SPACE_MARK * self.add_prefix + text.replace(" ", SPACE_MARK)) if text else ""
        return self.align(text.encode())[0].decode()

    def align(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them, and the end, the source byte where it comes from."""
        if not self.character_map and not self.squeeze_spaces:
            if not text:
                return b"", np.zeros(1, np.int64)
            source = np.frombuffer(text, np.uint8)
            widths = np.where(source == 0x20, 3, 1)
            origin = np.repeat(np.arange(len(text)), widths)
            prefix = np.zeros(3 * self.add_prefix, np.int64)
            return _MARK * self.add_prefix + text.replace(b" ", _MARK), np.concatenate((prefix, origin, [len(text)]))
        return self._align_mapped(text)

    def _align_mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        rules = CharacterMap(self.character_map) if self.character_map else None

        def step(at: int) -> tuple[int, bytes]:
            length, new = rules.longest_prefix(text, at) if rules else (0, b"")
            if length:
                return length, new
            lead = text[at]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            return width, text[at : at + width]

        at = 0
        if self.squeeze_spaces:
            while at < len(text) and step(at)[1] == b" ":
                at += step(at)[0]
        if at >= len(text):
            return b"", np.array([len(text)])
        out, origin = bytearray(), []
        if self.add_prefix:
            out += _MARK
            origin += [at] * 3
        after_space = self.squeeze_spaces
        while at < len(text):
            length, new = step(at)
            while after_space and new.startswith(b" "):
                new = new[1:]
            if new:
                marked = new.replace(b" ", _MARK)
                out += marked
                origin += [at] * len(marked)
                after_space = self.squeeze_spaces and new.endswith(b" ")
            at += length
        end = len(text)
        if self.squeeze_spaces:
            while out.endswith(_MARK):
                del out[-3:]
                end = origin[-3]
                del origin[-3:]
        return bytes(out), np.array([*origin, end])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; begin, end and other control tokens have none."""
        parts = list(map(self.surfaces.__getitem__, ids.tolist()))
        if self.add_prefix or self.squeeze_spaces:
            for i, part in enumerate(parts):
                if part:
                    parts[i] = part.removeprefix(b" ")
                    if parts[i] or not self.squeeze_spaces:
                        break
        raw = b"".join(parts)
        return raw.decode("utf-8", "replace-each-byte")


def parse_vocabulary(model: bytes) -> Vocabulary:
    """Read a serialised model; only byte-pair models with byte fallback are supported."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec, trainer = proto.normalizer_spec, proto.trainer_spec
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError("a byte-pair model with byte fallback and marked leading spaces is needed")
    pieces = [p.piece for p in proto.pieces]
    types = np.array([p.type for p in proto.pieces])
    if set(types.tolist()) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
        raise ValueError("user-defined and unused pieces are not supported")
    surfaces = []
    for piece, kind in zip(pieces, types, strict=True):
        surfaces.append(b"" if kind == _CONTROL else trainer.unk_surface.encode() if kind == _UNKNOWN
                        else bytes([int(piece[3:5], 16)]) if kind == _BYTE else piece.replace(SPACE_MARK, " ").encode())
    # The text a processor gets from us is normalised already, so its own normalisation is switched off.
    spec.Clear()
    spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
    original = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
    return Vocabulary(
        model=proto.SerializeToString(), pieces=pieces,
        ranks={p.piece: -p.score for p in proto.pieces if p.type == _NORMAL}, types=types,
        begin=trainer.bos_id, end=trainer.eos_id, character_map=original.precompiled_charsmap,
        add_prefix=original.add_dummy_prefix, squeeze_spaces=original.remove_extra_whitespaces,
        splits_at_spaces=not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces), surfaces=surfaces)


def read_vocabulary(path: str) -> Vocabulary:
    """Read the model file at ``path`` on the driver; tasks get its content with their code."""
    with open(path, "rb") as file:
        return parse_vocabulary(file.read())
