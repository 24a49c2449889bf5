"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Most documents have no copy, so their texts should not cross the network. Each partition
sends only its sorted fingerprints, compressed, to the owners of the fingerprint space. An
owner answers every message with a bitmap of the fingerprints that occur more than once.
Only documents marked so are shuffled with their texts and compared byte for byte.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysort.session import stored, work_dir

FINGERPRINT_BITS = 44
_MESSAGE = "part int, owner int, message binary, repeated binary"


def golomb_encode(values: np.ndarray) -> bytes:
    """Distinct rising integers as Golomb-Rice coded gaps.

    The low bits of all gaps follow the unary coded rest; five bytes in front hold the
    number of values and of low bits.
    """
    if not len(values):
        return b""
    low = max(0, int(np.log2(max(1, int(values[-1]) // len(values)))))
    gaps = np.diff(values, prepend=0)
    unary = np.zeros(int((gaps >> low).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> low) + 1) - 1] = 1
    bits = ((gaps[:, None] >> np.arange(low)) & 1).astype(np.uint8)
    head = len(values).to_bytes(4, "little") + bytes([low])
    return head + np.packbits(bits).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.int64)
    size, low = int.from_bytes(data[:4], "little"), data[4]
    split = 5 + -(-size * low // 8)
    bits = np.unpackbits(np.frombuffer(data[5:split], np.uint8), count=size * low).reshape(size, low)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(data[split:], np.uint8)))[:size]
    rest = np.diff(ends, prepend=-1) - 1
    return np.cumsum((rest << low) + bits.astype(np.int64) @ (1 << np.arange(low, dtype=np.int64)))


def _by_owner(prints: pd.Series, owners: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(owner, its distinct fingerprints in order, which of them repeat) for one partition."""
    values, counts = np.unique(prints.to_numpy(), return_counts=True)
    owner = values % owners
    return [(int(o), values[owner == o] // owners, counts[owner == o] > 1) for o in np.unique(owner)]


def _hash_table(values: np.ndarray) -> list[np.ndarray]:
    """The values by their low bits, about four in each place; there are 2^k places."""
    slots = 1 << max(0, len(values) // 4).bit_length()
    slot = values & (slots - 1)
    order = np.argsort(slot, kind="stable")
    return np.split(values[order], np.searchsorted(slot[order], np.arange(1, slots)))


def _plain(text: Column) -> Column:
    """The text with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def suspected_copies(prints: DataFrame, owners: int) -> DataFrame:
    """Fingerprints that occur more than once, as one hash table `suspects` for each `part`.

    The table is an array of 2^k short arrays; a fingerprint is in the one that its low k bits name.

    `prints` has the columns part and print. What an owner receives is one message for each
    partition at most, so a text that a third of the rows share weighs no more than others.
    """

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        part = rows["part"].iloc[0]
        return pd.DataFrame(
            [(part, o, golomb_encode(v), np.packbits(r).tobytes()) for o, v, r in _by_owner(rows["print"], owners)],
            columns=["part", "owner", "message", "repeated"],
        )

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        sets = [golomb_decode(m) for m in messages["message"]]
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [
            np.packbits(np.isin(own, shared) | np.unpackbits(np.frombuffer(r, np.uint8), count=len(own)).astype(bool))
            for own, r in zip(sets, messages["repeated"], strict=True)
        ]
        return messages[["part", "owner"]].assign(bitmap=[b.tobytes() for b in bitmaps])

    def receive(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"part": [], "suspects": []})
        bitmaps = dict(zip(replies["owner"], replies["bitmap"], strict=True))
        found = [
            v[np.unpackbits(np.frombuffer(bitmaps[o], np.uint8), count=len(v)).astype(bool)] * owners + o
            for o, v, _ in _by_owner(rows["print"], owners)
        ]
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "suspects": [_hash_table(np.concatenate(found))]})

    messages = prints.groupBy("part").applyInPandas(send, _MESSAGE)
    replies = messages.groupBy("owner").applyInPandas(answer, "part int, owner int, bitmap binary")
    pairs = prints.groupBy("part").cogroup(replies.groupBy("part"))
    return pairs.applyInPandas(receive, "part int, suspects array<array<bigint>>")


def mark_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents with equal texts and mark the one with the smallest key to stay.

    Texts are equal when identical after each run of ASCII white space has become one space;
    a null text counts as empty. Adds keep_id (the key of the row that stays), group_size,
    kept and text_sha256 (of the text so normalised). Exactly one row of a group is kept:
    null keys come last, and of equal keys any one stays.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = docs.select(
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("place"),
        F.spark_partition_id().alias("part"),
        _plain(F.col(text)).alias("plain"),
    ).select(
        "row", "place", "part",
        F.shiftrightunsigned(F.xxhash64("plain"), 64 - FINGERPRINT_BITS).alias("print"),
        F.sha2("plain", 256).alias("sha"),
    )
    # Bucketed by partition, the documents can meet their partition's suspects without a shuffle.
    # Spark only reads buckets through its catalog; the entry goes as soon as the table is open.
    table = f"exact_duplicates_{uuid.uuid4().hex}"
    path = work_dir(spark, "exact_duplicates")
    staged.write.bucketBy(buckets, "part").option("path", path).saveAsTable(table)
    staged = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    suspects = stored(suspected_copies(staged.select("part", "print"), buckets), "suspected_copies")
    slot = F.col("print").bitwiseAND(F.size("suspects").cast("long") - 1).cast("int")
    marked = staged.join(suspects.hint("shuffle_hash"), "part", "left").withColumn(
        "suspect", F.coalesce(F.array_contains(F.col("suspects")[slot], F.col("print")), F.lit(False))
    )
    own = F.col(f"row.{key}")
    order = F.struct(own.isNull().alias("missing"), own.alias("key"), F.col("place").alias("place"))
    copies = marked.where("suspect").select("row", "place", "sha")
    groups = (
        copies.groupBy(_plain(F.col(f"row.{text}")).alias("plain"))
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
        .select(F.sha2("plain", 256).alias("sha"), "first", "n")
    )
    alone = marked.where(~F.col("suspect")).select("row", "sha", own.alias("keep_id"), F.lit(1).cast("long").alias("n"), F.lit(True).alias("kept"))
    grouped = copies.join(groups, "sha").select(
        "row", "sha", F.col("first.key").alias("keep_id"), "n", (F.col("place") == F.col("first.place")).alias("kept")
    )
    new = {"keep_id", "group_size", "kept", "text_sha256"}
    return alone.union(grouped).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in new],
        "keep_id", F.col("n").alias("group_size"), "kept", F.col("sha").alias("text_sha256"),
    )
