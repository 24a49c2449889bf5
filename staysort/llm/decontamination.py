"""Benchmark decontamination: find benchmark wording in documents, cut it out or drop them."""

from __future__ import annotations

import re
from itertools import count, repeat

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staysort.llm.texts import folded_words, per_text, utf8
from staysort.session import stored

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOUND = "n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


class _Windows:
    """The benchmark n-grams of one length: sorted hashes, a place of each and the items that have it."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, items: np.ndarray, size: int):
        self.size = size
        for seed in count():
            # Drawn again until different wordings have different hashes, so one place speaks for a hash.
            self.factors = np.random.default_rng(seed).integers(1, 1 << 62, size, np.int64) | 1
            hashes = self.hashes(ids, starts)
            order = np.lexsort([items, hashes])
            self.known, first, copies = np.unique(hashes[order], return_index=True, return_counts=True)
            self.places = starts[order[first]]
            if self.same_words(ids, starts[order], ids, np.repeat(self.places, copies)).all():
                break
        self.items, self.bounds = items[order], np.append(first, len(order))

    def hashes(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(starts), np.int64)
        for i, factor in enumerate(self.factors):
            total += (ids[starts + i] + np.int64(1)) * factor
        return total

    def same_words(self, ids: np.ndarray, starts: np.ndarray, others: np.ndarray, places: np.ndarray) -> np.ndarray:
        same = np.ones(len(starts), bool)
        for i in range(self.size):
            same &= ids[starts + i] == others[places + i]
        return same


class BenchmarkGrams:
    """The word n-grams of benchmark items: a hash set for scanning, the wording to verify hits.

    An item of fewer than `width` words, but not none, is one n-gram of its own length. All but
    the distinct words are number arrays, some 20 bytes a benchmark word.
    """

    def __init__(self, items: list[Row], width: int):
        self.words: dict[bytes, int] = {}
        self.names = [item["item"] for item in items]
        texts = []
        for item in items:
            words = folded_words(item["text"])
            texts.append(np.fromiter((self.words.setdefault(w, len(self.words)) for w in words), np.int32, len(words)))
        self.ids = np.concatenate([np.zeros(0, np.int32), *texts])
        lengths = np.array([len(text) for text in texts], np.int64)
        ends = np.cumsum(lengths)
        sizes = np.minimum(lengths, width)
        self.tables = []
        for size in np.unique(sizes[sizes > 0]):
            own = np.flatnonzero(sizes == size)
            windows = lengths[own] - size + 1
            within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = np.repeat(ends[own] - lengths[own], windows) + within
            self.tables.append(_Windows(self.ids, starts.astype(np.int32), np.repeat(own, windows).astype(np.int32), int(size)))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(start, stop) of every place where an n-gram stands, checked word for word, and the items found."""
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        spans, names = [], set()
        for table in self.tables:
            size = table.size
            # Only a stretch of known words can hold an n-gram.
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            hashes = table.hashes(ids, starts)
            near = np.minimum(np.searchsorted(table.known, hashes), len(table.known) - 1)
            hit = table.known[near] == hashes
            starts, near = starts[hit], near[hit]
            hit = table.same_words(ids, starts, self.ids, table.places[near])
            spans += [(start, start + size) for start in starts[hit].tolist()]
            for gram in np.unique(near[hit]):
                names.update(self.names[i] for i in table.items[table.bounds[gram] : table.bounds[gram + 1]])
        return spans, names


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _cut(data: bytes, spans: list[dict] | None) -> tuple[str]:
    """The text without the words of `spans` (and what stands between them)."""
    if not spans:
        return (data.decode("utf-8", "replace"),)
    words = [m.span() for m in _WORD.finditer(data)]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : words[span["start"]][0]])
        at = words[span["stop"] - 1][1]
    return (b"".join([*kept, data[at:]]).decode("utf-8", "replace"),)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    width: int = 13,
    one_in: int = 20,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Mark the words of every whole text that stand inside an n-gram of a benchmark item.

    Adds n_words, n_hit, n_items (items found), items_sha256 (of their ids as sorted,
    comma-joined strings), contaminated (at least one word in `one_in` is hit, and one at least)
    and spans (the hit word ranges). A null or empty text has no words and is clean; an empty
    benchmark leaves every text clean; a null item id counts as an empty string.

    The n-grams are broadcast. A benchmark of more than `broadcast_bytes` is taken in slices
    of about that size, one pass over the documents for each, so memory stays bounded.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), utf8(item_text).alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + size // broadcast_bytes
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(StructType.fromDDL(_FOUND)).alias("found"))
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k)
        grams = spark.sparkContext.broadcast(BenchmarkGrams(part.collect(), width))

        def scan(data: bytes, before: dict | None, grams=grams) -> tuple[int, list, list]:
            words = folded_words(data)
            spans, names = grams.value.find(words)
            if before:
                spans += [(s["start"], s["stop"]) for s in before["spans"]]
                names.update(before["items"])
            return len(words), _merged(spans), sorted(names)

        made = per_text(scan, _FOUND)(utf8(F.col("row").getField(text)), F.col("found"))
        found = found.select("row", made.alias("found"))
        if k + 1 < slices:
            found = stored(found, "decontamination")
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    counted = found.select("row", "found", hit.alias("n_hit"))
    made = F.struct(
        F.col("found.n_words").alias("n_words"),
        F.col("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("found.n_words"))).alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )
    new = {"n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"}
    old = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in new]
    return counted.select("row", made.alias("made")).select(*old, "made.*")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", spans: bool = False, **options) -> DataFrame:
    """Documents without benchmark wording, in the columns of `docs`.

    Drops contaminated documents; with `spans`, keeps them all and cuts the hit words out of
    their texts instead.
    """
    marked = find_contamination(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), benchmark, **options)
    if not spans:
        return marked.where(~F.col("contaminated")).select("doc.*")
    cut = marked.select("doc", per_text(_cut, "text string")(utf8("text"), F.col("spans")).alias("cut"))
    whole = F.when(F.col("doc").getField(text).isNotNull(), F.col("cut.text"))
    return cut.select(*[(whole if c == text else F.col("doc").getField(c)).alias(c) for c in docs.columns])
