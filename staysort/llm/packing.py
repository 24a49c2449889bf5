"""Best-fit packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.llm.texts import per_text, utf8
from staysort.llm.token_counts import _byte_symbols
from staysort.session import stored
from staysort.operators.ordinal import with_ordinal

#: The most distinct stretches of text a worker remembers; beyond it, it starts afresh.
REMEMBERED_STRETCHES = 500_000
#: A lone space between other characters always begins a token, so texts can be cut there.
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenIds(dict):
    """Little-endian unsigned 32-bit token ids per stretch of text, encoded on first use."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = {symbol: b for b, symbol in enumerate(_byte_symbols())}
        ranks = {bytes(map(to_byte.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("packing", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED_STRETCHES:
            self.clear()
        ids = np.array(self.encoding.encode(stretch, allowed_special="all"), "<u4").tobytes()
        self[stretch] = ids
        return ids

    def of(self, text: str) -> bytes:
        first, *rest = _LONE_SPACE.split(text)
        return self[first] + b"".join([self[" " + stretch] for stretch in rest])


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """One table per worker process and vocabulary file, kept between tasks."""
    return TokenIds(path)


def cut_pieces(
    docs: DataFrame, vocabulary: str, text: str = "text", capacity: int = 2048, end: int = 0, with_ids: bool = False
) -> DataFrame:
    """Tokenize every whole text, add the id `end`, and cut what exceeds `capacity`.

    One row per piece with the other columns of `docs` and piece, start, length, ids_crc32
    and, with `with_ids`, the ids as little-endian unsigned 32-bit numbers. Only the first
    piece of a long document may be shorter than `capacity`.
    """

    def cut(data: bytes) -> tuple[list]:
        ids = token_ids(vocabulary).of(data.decode("utf-8", "replace")) + end.to_bytes(4, "little")
        size = len(ids) // 4
        bounds = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
        pieces = []
        for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            own = ids[4 * start : 4 * stop]
            pieces.append((piece, start, stop - start, crc32(own), *([own] if with_ids else [])))
        return (pieces,)

    kind = "piece:int,start:bigint,length:bigint,ids_crc32:bigint" + ",ids:binary" * with_ids
    new = {"piece", "start", "length", "ids_crc32", "ids", text.lower()}
    made = docs.select(F.struct("*").alias("row"), per_text(cut, f"pieces array<struct<{kind}>>")(utf8(text)).alias("made"))
    old = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in new]
    return made.select("row", F.explode("made.pieces").alias("piece")).select(*old, "piece.*")


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for pieces that are known only by length and rank.

    Sizes are taken from the largest down. Those of one size go, by rank, to the sequences
    with the smallest gap that still holds them; these gaps are updated, and what is left
    moves on to the next larger gap and at last to new sequences. Sequences with equal gaps
    are kept as ranges, so the work depends on the lengths that occur, not on the pieces.

    Returns rows (rank, per_sequence, sequence, offset), rising by rank: pieces from `rank`
    on, ranked by length, fill sequences from `sequence` on, `per_sequence` to each, from
    `offset` on.
    """
    ranks, total = {}, 0
    for size in sorted(counts):
        ranks[size], total = total, total + counts[size]
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    plan, sequences = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = ranks[size], counts[size]
        while left:
            at = bisect_left(open_gaps, size)
            if at < len(open_gaps):
                gap = open_gaps[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // size))
                sequences += n
            each = gap // size
            full, rest = min(n, left // each), 0
            if full < n:
                rest = left - full * each
            plan.append((rank, each, first, capacity - gap))
            leave(gap - each * size, first, full)
            if rest:
                leave(gap - rest * size, first + full, 1)
            leave(gap, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset: the place of each piece in as few sequences as best-fit finds.

    Pieces are range-sorted by length over the cluster; only the number of pieces of each
    length, at most `capacity` rows, is combined into the plan that every task then applies
    to its own pieces. A length held by a third of all pieces spreads over many tasks. Sequence
    ids run from 0 and offsets leave no gap inside a sequence.
    """
    ranked = with_ordinal(pieces.select(F.struct("*").alias("row"), F.col("length").alias("size")), ["size"], "rank")
    counts = {row["size"]: row["count"] for row in ranked.groupBy("size").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))

    def place(rank: pa.Array, size: pa.Array) -> pa.Array:
        rank, size = rank.to_numpy(), size.to_numpy()
        first, each, sequence, offset = plan.value[np.searchsorted(plan.value[:, 0], rank, "right") - 1].T
        own = rank - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + own // each), pa.array(offset + own % each * size)], ["sequence_id", "offset"]
        )

    place.__annotations__ = {"rank": pa.Array, "size": pa.Array, "return": pa.Array}
    placed = ranked.select("row", F.arrow_udf(place, "sequence_id long, offset long")("rank", "size").alias("place"))
    old = [F.col("row").getField(c).alias(c) for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return placed.select(*old, "place.*")


def pack_documents(docs: DataFrame, vocabulary: str, text: str = "text", capacity: int = 2048, **options) -> DataFrame:
    """`cut_pieces`, then `pack_pieces`. A null or empty text is a piece with the end id alone."""
    return pack_pieces(stored(cut_pieces(docs, vocabulary, text, capacity, **options), "pieces"), capacity)
