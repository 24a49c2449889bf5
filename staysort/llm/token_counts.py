"""Token counts by heap-driven byte-pair merging, without producing token ids."""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.llm.texts import per_text, utf8, with_fields

#: The most distinct chunks a worker remembers; beyond it, it starts afresh.
REMEMBERED_CHUNKS = 400_000


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges byte-pair encoding applies to `symbols`.

    Adjacent pairs wait in a heap by rank, then place; the symbols form a linked list. The
    lowest pair is popped and merged, and the merged symbol's new pairs join the heap. A
    popped pair whose symbols have changed since is skipped.
    """
    symbols = list(symbols)
    size = len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    heap = [
        (rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None
    ]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = after[left]
        if right >= size or symbols[left] != pair[0] or symbols[right] != pair[1]:
            continue
        merges += 1
        symbols[left] = pair[0] + pair[1]
        symbols[right] = ""
        after[left] = following = after[right]
        if following < size:
            before[following] = left
            new = (symbols[left], symbols[following])
            if (rank := ranks.get(new)) is not None:
                heapq.heappush(heap, (rank, left, new))
        if (previous := before[left]) >= 0:
            new = (symbols[previous], symbols[left])
            if (rank := ranks.get(new)) is not None:
                heapq.heappush(heap, (rank, previous, new))
    return merges


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class ChunkCounts(dict):
    """Tokens per chunk (a run of text between ASCII white space), counted on first use.

    The tokenizer drops white space and never merges across it, so a text has as many
    tokens as its chunks together.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ranks = {tuple(p.split(" ") if isinstance(p, str) else p): i for i, p in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"] or ""
        self.symbols = _byte_symbols()
        split = next(s for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))

    def __missing__(self, chunk: bytes) -> int:
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        text = chunk.decode("utf-8", "replace")
        plain = self.special.split(text)
        # Lower case letter by letter: a final capital sigma gets no form of its own.
        count = len(plain) - 1 + sum(
            self.word_tokens(piece)
            for part in plain
            for piece in self.pieces.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        )
        self[chunk] = count
        return count

    def word_tokens(self, piece: str) -> int:
        symbols = [self.symbols[b] for b in piece.encode("utf-8")]
        symbols[-1] += self.end
        return len(symbols) - count_merges(symbols, self.ranks)


@lru_cache(maxsize=2)
def chunk_counts(path: str) -> ChunkCounts:
    """One table per worker process and vocabulary file, kept between tasks."""
    return ChunkCounts(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) to every row.

    `vocabulary` is the path of a word-level byte-pair tokenizer file that every executor
    can open. Special tokens written out in a text count as one token each; none are
    added. A null or empty text has 0 bytes and 0 tokens.
    """

    def measure(data: bytes) -> tuple[int, int, bool]:
        tokens = sum(map(chunk_counts(vocabulary).__getitem__, data.split()))
        return len(data), tokens, tokens > limit

    return with_fields(docs, per_text(measure, "n_bytes long, n_tokens long, over_limit boolean")(utf8(F.col(text))))
