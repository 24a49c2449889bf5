"""Substring deduplication: remove passages that an earlier document already has.

A window is `width` consecutive words. Exchanging every window of a corpus would cost more than
the texts themselves, so three steps narrow it down:

1. Each window names one of its short phrases, the one with the smallest hash. Equal windows
   name the same phrase, and neighbouring windows mostly share theirs, so few phrases leave a
   document. A phrase that two documents name is confirmed as recurring.
2. Documents are dealt into shards. A shard compiles the recurring phrases that its own documents
   name into an Aho-Corasick automaton and streams these documents through it. Windows that name
   a phrase found there are candidates. An automaton is thus never larger than its shard's text,
   and each document passes through one automaton only, however large the corpus is.
3. Only candidate windows are exchanged, by hash, to find the first document of each. Documents
   get back the places of windows that began earlier elsewhere, and drop these words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.llm.texts import per_text, utf8
from staysort.session import passing, stored

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SECOND_BASE = 0xD1B54A32D192ED03
#: A phrase has eight words: with one byte of each word's hash, it is a 64-bit number.
_PHRASE = 8
#: About as many phrases go into one automaton, which takes some 100 MB.
PHRASES_PER_SHARD = 100_000
_CANDIDATES_PER_BATCH = 200_000


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, np.uint64(base))]))


def window_hashes(words: np.ndarray, width: int, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive word hashes, in time linear in the words."""
    up, down = _powers(base, len(words)), _powers(pow(base, -1, 1 << 64), len(words))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * down[:-1], dtype=np.uint64)])
    mixed = (sums[width:] - sums[:-width]) * up[: len(words) - width + 1]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def window_checks(words: np.ndarray, width: int) -> np.ndarray:
    """24 further bits for every window. Among 10^12 different windows, two that agree in all 88
    bits turn up with odds of 1 to 600; in 64 bits alone, tens of thousands would."""
    return (window_hashes(words, width, _SECOND_BASE) >> np.uint64(40)).astype(np.int32)


def _word_hashes(data: bytes) -> np.ndarray:
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def phrases(words: np.ndarray, size: int) -> np.ndarray:
    """Every `size` consecutive words as a number: its bytes are the low bytes of their hashes."""
    letters, count = words & np.uint64(0xFF), len(words) - size + 1
    codes = np.zeros(count, np.uint64)
    for k in range(size):
        codes |= letters[k : k + count] << np.uint64(8 * k)
    return codes


def named_phrases(words: np.ndarray, width: int) -> np.ndarray:
    """The phrase that each window of at least `width` words names."""
    size = min(_PHRASE, width)
    least = phrases(words, size) * np.uint64(_BASE)
    reach, step = width - size + 1, 1
    while 2 * step <= reach:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if reach > step:
        least = np.minimum(least[: step - reach], least[reach - step :])
    return least * np.uint64(_INVERSE)


def compile_phrases(codes: np.ndarray, size: int) -> ahocorasick.Automaton:
    """An automaton over texts in which each word is one letter, the low byte of its hash."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    letters = codes.astype("<i8").tobytes().decode("latin-1")
    for at in range(0, len(letters), 8):
        automaton.add_word(letters[at : at + size])
    automaton.make_automaton()
    return automaton


def candidate_windows(words: np.ndarray, automaton: ahocorasick.Automaton, width: int) -> np.ndarray:
    """The places of windows that name a phrase of the automaton."""
    size = min(_PHRASE, width)
    letters = words.astype(np.uint8).tobytes().decode("latin-1")
    ends = np.fromiter((end for end, _ in automaton.iter(letters)), np.int64)
    if not len(ends):
        return ends
    return np.flatnonzero(np.isin(named_phrases(words, width), phrases(words, size)[ends - size + 1]))


def _stream_shards(width: int):
    """A function of batches in which a shard's phrases come right before its documents."""

    def batch(found: list[tuple]) -> pa.RecordBatch:
        docs, prints, places, hashes, checks = zip(*found, strict=True)
        sizes = [len(own) for own in places]
        columns = [np.repeat(np.array(docs, np.int64), sizes), np.repeat(np.array(prints, np.int32), sizes)]
        columns += [np.concatenate(places).astype(np.int32), np.concatenate(hashes).view(np.int64), np.concatenate(checks)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "print", "place", "window", "check"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled, automaton, found, waiting = None, None, [], 0
        for rows in batches:
            for shard, codes, doc, mark, text in zip(*rows.columns, strict=True):
                if codes.is_valid:
                    automaton = None  # the last one goes before the next is built
                    compiled, automaton = shard, compile_phrases(codes.values.to_numpy(), min(_PHRASE, width))
                elif shard == compiled and len(words := _word_hashes(text.as_py())) >= width:
                    places = candidate_windows(words, automaton, width)
                    if len(places):
                        hashes, checks = window_hashes(words, width)[places], window_checks(words, width)[places]
                        found.append((doc.as_py(), mark.as_py(), places, hashes, checks))
                        waiting += len(places)
                if waiting > _CANDIDATES_PER_BATCH:
                    yield batch(found)
                    found, waiting = [], 0
        if found:
            yield batch(found)

    return run


def _candidates(named: DataFrame, named_by: DataFrame, width: int) -> DataFrame:
    """Every window that names a phrase which two documents name, with its document and place."""
    partitions = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(partitions, named_by.count() // PHRASES_PER_SHARD)
    shard = F.pmod(F.hash("doc", "print"), F.lit(shards)).alias("shard")
    recurring = named_by.groupBy("phrase").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("phrase")
    compiled = (
        named_by.select("phrase", shard).distinct().join(recurring, "phrase")
        .groupBy("shard").agg(F.collect_list("phrase").alias("phrases"))
        .selectExpr("shard", "phrases", "null as doc", "null as print", "null as text")
    )
    streamed = compiled.union(named.select(shard, F.lit(None), "doc", "print", utf8("text")))
    return (
        streamed.repartition("shard")
        .sortWithinPartitions("shard", F.col("phrases").isNull())
        .mapInArrow(_stream_shards(width), "doc long, print int, place int, window long, check int")
    )


def _first_documents(windows: DataFrame) -> DataFrame:
    """The document with the smallest key for each window that two documents have."""
    ends = windows.groupBy("window", "check").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    return ends.where("first < last").select("window", "check", "first")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """Remove each word inside a window that also starts in a document with a smaller key.

    Words stand between ASCII white space and are compared unchanged; windows are judged on
    the input, not on what is left. Adds n_words, n_removed and kept_text, the other words
    joined by one space. A null text has no words. A document without a key counts as the last;
    documents with equal keys leave each other alone.
    """
    old = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", "kept_text")]
    # The text travels once, not within the row; its hash tells documents with equal keys apart.
    named = docs.select(
        F.struct(*[c for c in old if c != text], F.lit(0)).alias("row"),
        F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.hash(text).alias("print"),
        F.col(text).alias("text"),
    )

    def name(data: bytes) -> tuple[list[int]]:
        words = _word_hashes(data)
        return (np.unique(named_phrases(words, width)).view(np.int64).tolist() if len(words) >= width else [],)

    named_by = named.select("doc", "print", per_text(name, "phrases array<bigint>")(utf8("text")).alias("made"))
    named_by = named_by.select("doc", "print", F.explode("made.phrases").alias("phrase"))
    with (
        passing(named_by, "phrases", "zstd") as named_by,
        passing(_candidates(named, named_by, width), "windows", "zstd") as windows,
        # Written out, so that the join can split the rows of a window that very many documents share.
        passing(_first_documents(windows), "first_windows") as firsts,
    ):
        again = windows.join(firsts, ["window", "check"]).where("doc > first")
        places = stored(again.groupBy("doc", "print").agg(F.collect_set("place").alias("places")), "repeated_places")

    def remove(data: bytes, places: list[int] | None) -> tuple[int, int, str]:
        words = data.split()
        if not places:
            return len(words), 0, b" ".join(words).decode("utf-8", "replace")
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, np.array(places) + width, -1)
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode("utf-8", "replace")

    joined = named.join(places.hint("shuffle_hash"), ["doc", "print"], "left")
    made = per_text(remove, "n_words long, n_removed long, kept_text string")(utf8("text"), "places")
    columns = [F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in old]
    return joined.select("row", "text", made.alias("made")).select(*columns, "made.*")
