"""SentencePiece encoding that knows where in the original text each piece stands, and decoding.

A text is first normalised: at each place the longest prefix that the model's compiled character
map knows is replaced, and each byte written remembers the place it came from. Byte-pair merging
then works on the normalised text, and the ends of the pieces lead back to byte offsets of the
original, whatever normalisation did to its length.
"""

from __future__ import annotations

import codecs
import heapq
import re
import struct
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from staysort.llm.texts import add_per_text

SPACE = "▁"  # stands for a space inside pieces
#: The most distinct stretches of text a worker remembers; beyond it, it starts afresh.
REMEMBERED_STRETCHES = 400_000
_UNKNOWN = " ⁇ "
_SHORT, _NEVER = 100, float("inf")
_Piece = model_format.ModelProto.SentencePiece

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class CharacterMap:
    """A compiled map from character sequences to their normal forms.

    The file format is a size, a trie as a double array of that size, and the normal forms, each
    ended by a zero byte. An array unit holds a label, a flag for a value, and an offset to its
    children; the value is a place among the normal forms.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.forms = compiled[4 + size :]
        root = self._children(0)
        opening = bytes(b for b in range(1, 256) if self.units and self.units[root ^ b] & 0x800000FF == b)
        # Where no entry can start, the text stays as it is.
        self.opening = re.compile(b"[" + re.escape(opening) + b"]") if opening else None

    def _children(self, node: int) -> int:
        unit = self.units[node] if self.units else 0
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def longest_prefix(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and normal form of the longest entry that `data` has at `start`."""
        node, found = self._children(0), None
        for at in range(start, len(data)):
            node ^= data[at]
            unit = self.units[node]
            if unit & 0x800000FF != data[at]:
                break
            node = self._children(node)
            if unit & 0x100:
                found = at + 1 - start, self.units[node] & 0x7FFFFFFF
        if found:
            return found[0], self.forms[found[1] : self.forms.index(b"\0", found[1])]
        return None

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normal form of `data`, and for each of its bytes where the replaced prefix began."""
        parts, origins, copied, at = [], [], 0, 0
        while self.opening and (opening := self.opening.search(data, at)):
            at = opening.start()
            entry = self.longest_prefix(data, at)
            if entry is None:
                # A whole character, so that no entry is looked for inside it.
                at += 1 if data[at] < 0xC0 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
                continue
            size, form = entry
            parts += [data[copied:at], form]
            origins += [_character_starts(data[copied:at]) + copied, np.full(len(form), at)]
            copied = at = at + size
        parts.append(data[copied:])
        origins.append(_character_starts(data[copied:]) + copied)
        return b"".join(parts), np.concatenate(origins)


def _character_starts(data: bytes) -> np.ndarray:
    """For each byte of a text, the place of the first byte of its character."""
    values = np.frombuffer(data, np.uint8)
    return np.maximum.accumulate(np.where(values & 0xC0 != 0x80, np.arange(len(values)), 0))


class Normalizer:
    """Character map, white space and the leading space, as a model's specification asks."""

    def __init__(self, spec: model_format.NormalizerSpec):
        self.spec = spec
        self.map = CharacterMap(spec.precompiled_charsmap)

    def __call__(self, data: bytes) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in `data`."""
        plain, origin = self.map.apply(data)
        values = np.frombuffer(plain, np.uint8)
        if self.spec.remove_extra_whitespaces:
            space = values == 0x20
            kept = ~(space & np.append(True, space)[:-1])
            values, origin = values[kept], origin[kept]
        if not len(values):
            return "", np.array([0])
        text = values.tobytes().decode("utf-8", "replace")
        if self.spec.add_dummy_prefix:
            text = " " + text
            values, origin = np.concatenate([[0x20], values]), np.concatenate([origin[:1], origin])
        if self.spec.escape_whitespaces:
            text = text.replace(" ", SPACE)
            origin = np.repeat(origin, np.where(values == 0x20, len(SPACE.encode()), 1))
        origin = np.append(origin, len(data))
        if self.spec.remove_extra_whitespaces:
            text = text.rstrip(SPACE if self.spec.escape_whitespaces else " ")
            origin = origin[: len(text.encode()) + 1]
        return text, origin


def _stretches(pieces: Iterable[str]) -> re.Pattern:
    """A pattern that cuts normalised texts only where no piece can reach across.

    That is before a space that follows another character, and between marks (ASCII characters
    that are no letters, and whatever stands beside a mark in some piece) and other characters.
    """
    beside: dict[str, set[str]] = {}
    for piece in pieces:
        piece = piece.lstrip(SPACE)
        if SPACE in piece:
            return re.compile(".+", re.S)
        for a, b in zip(piece, piece[1:]):
            beside.setdefault(a, set()).add(b)
            beside.setdefault(b, set()).add(a)
    new = marks = {chr(c) for c in range(128) if not chr(c).isalpha()}
    while new:
        new = set().union(*(beside.get(mark, ()) for mark in new)) - marks
        marks = marks | new
    listed = re.escape("".join(sorted(marks)))
    return re.compile(f"{SPACE}*(?:[{listed}]+|[^{listed}{SPACE}]+)|{SPACE}+")


class SentencePieces(dict):
    """A byte-pair model: the pieces of each stretch of normalised text, merged on first use.

    A piece is coded as two 32-bit numbers, its id and its size in bytes.
    """

    def __init__(self, path: str):
        model = model_format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = {piece.type for piece in model.pieces}
        trained = model.trainer_spec
        if trained.model_type != trained.BPE or not trained.byte_fallback or kinds & {_Piece.USER_DEFINED, _Piece.UNUSED}:
            raise ValueError(f"{path} is not a byte-pair model with byte pieces and without pieces of the user's own")
        self.normalize = Normalizer(model.normalizer_spec)
        self.ids = {piece.piece: i for i, piece in enumerate(model.pieces) if piece.type == _Piece.NORMAL}
        self.ranks = {piece: -model.pieces[i].score for piece, i in self.ids.items()}
        self.coded = {piece: struct.pack("=2i", i, len(piece.encode())) for piece, i in self.ids.items()}
        byte_of = {i: int(piece.piece[3:5], 16) for i, piece in enumerate(model.pieces) if piece.type == _Piece.BYTE}
        self.bytes = {value: struct.pack("=2i", i, 1) for i, value in byte_of.items()}
        self.end = next(i for i, piece in enumerate(model.pieces) if piece.piece == trained.eos_piece)
        self.stretches = _stretches(self.ids)
        self.written = [
            bytes([byte_of[i]]) if i in byte_of
            else b"" if piece.type == _Piece.CONTROL
            else _UNKNOWN.encode() if piece.type == _Piece.UNKNOWN
            else piece.piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(model.pieces)
        ]
        self.controls = {i for i, piece in enumerate(model.pieces) if piece.type == _Piece.CONTROL}
        self.opens_with_space = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}

    def pieces(self, stretch: str) -> list[str]:
        """Merge adjacent pieces, the best-ranked pair first and from the left, while any is known."""
        if len(stretch) > _SHORT:
            return self._long_pieces(stretch)
        parts, rank = list(stretch), self.ranks.get
        ranks = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != _NEVER:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], _NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], _NEVER)
        return parts

    def _long_pieces(self, stretch: str) -> list[str]:
        """The same with a heap of pairs and a linked list, whose time hardly grows with the length."""
        size, parts = len(stretch), list(stretch)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap: list[tuple[float, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < size and (rank := self.ranks.get(pair := parts[left] + parts[right])) is not None:
                heapq.heappush(heap, (rank, left, pair))

        for place in range(size - 1):
            offer(place, place + 1)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if not parts[left] or right >= size or parts[left] + parts[right] != pair:
                continue  # one of the two has been merged since
            parts[left], parts[right] = pair, ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
            offer(before[left], left)
            offer(left, following)
        return [part for part in parts if part]

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED_STRETCHES:
            self.clear()
        pieces = self.pieces(stretch)
        try:
            found = b"".join([self.coded[piece] for piece in pieces])
        except KeyError:  # some character is no piece, so its bytes are
            found = b"".join([self.coded.get(piece) or b"".join([self.bytes[b] for b in piece.encode()]) for piece in pieces])
        self[stretch] = found
        return found

    def encode(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text and an end id, and the bounds of their bytes in the text."""
        text, origin = self.normalize(data)
        coded = np.frombuffer(b"".join([self[stretch] for stretch in self.stretches.findall(text)]), np.int32)
        ids, sizes = coded[::2], coded[1::2]
        bounds = origin[np.concatenate([[0], np.cumsum(sizes), [sizes.sum()]])]
        return np.append(ids, np.int32(self.end)), bounds.astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`, without the space that normalisation put in front."""
        # A control piece writes nothing, but the bytes around it don't belong together.
        runs = [[]]
        for i in ids:
            runs.append([]) if i in self.controls else runs[-1].append(self.written[i])
        text = "".join([b"".join(run).decode("utf-8", "each_byte") for run in runs])
        first = next((i for i in ids if i not in self.controls), None)
        spec = self.normalize.spec
        if first in self.opens_with_space and (spec.add_dummy_prefix or spec.remove_extra_whitespaces):
            text = text[1:]
        return text


@lru_cache(maxsize=1)
def sentence_pieces(path: str) -> SentencePieces:
    """One model per worker process, kept between tasks."""
    return SentencePieces(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add `ids`, the pieces of each whole text and an end id, and `bounds`, their places.

    Piece i covers the bytes from bounds[i] up to bounds[i + 1] of the text in UTF-8, so there is
    one more bound than ids. Where normalisation makes several pieces of one character, the last
    of them covers it. With `decoded`, the text that the ids give back is added too, so that a
    round trip can be checked without sending the ids to Python again. A null or empty text has
    the end id alone. `model` is the path of a byte-pair model file that every executor can open.
    Columns of these names give way.
    """

    def encode(data: bytes) -> tuple:
        pieces = sentence_pieces(model)
        ids, bounds = pieces.encode(data)
        return (ids, bounds, pieces.decode(ids.tolist())) if decoded else (ids, bounds)

    return add_per_text(docs, encode, "ids array<int>, bounds array<int>" + ", decoded string" * decoded, text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text of an array of piece ids; null for a null array."""

    def decode(column: pa.Array) -> pa.Array:
        pieces = sentence_pieces(model)
        return pa.array([pieces.decode(own.as_py()) if own.is_valid else None for own in column], pa.string())

    decode.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "string")(ids)
