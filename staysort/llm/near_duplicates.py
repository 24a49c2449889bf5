"""SimHash near-duplicates, found by covering locality-sensitive hashing."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.llm.components import connected_components
from staysort.llm.texts import per_text, utf8, with_fields
from staysort.session import stored

_BLOCK = 1 << 16
#: About half as many fingerprints are compared with each other in one go.
_CHUNK = 256


def simhash(data: bytes, width: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats included, as a signed integer.

    Words stand between ASCII white space, A-Z in lower case. A text of fewer than `width`
    words is one shingle; one without words is 0. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes (seed 42).
    """
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = [stop - 1 for stop in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(stop + 1 for stop in stops[:-1])]
    ends = stops[min(width, len(words)) - 1 :]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)), "<u8", len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two 64-bit numbers within `radius` bits agree under one of them.

    Every bit gets a vector of radius + 1 binary digits, not all zero. Mask v has the bits
    whose vector has an odd product with v. The vectors of `radius` differing bits span less
    than the whole space, so some v is orthogonal to them all: its mask hides every difference.
    """
    masks = (1 << radius + 1) - 1
    vectors = [bit % masks + 1 for bit in range(64)]
    chosen = [sum(1 << b for b, x in enumerate(vectors) if (v & x).bit_count() % 2) for v in range(1, masks + 1)]
    return [mask - (mask >> 63 << 64) for mask in chosen]


def _spanning_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what the pairs within `radius` bits connect, fewer than `members`."""
    rest, links = np.array(members, np.int64), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= radius
            links += [(int(one), int(other)) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `print` within `radius` bits.

    Fingerprints meet in a bucket for each covering mask. Two in a bucket are compared in
    place. Larger buckets are dealt in chunks, each pair of chunks being one bounded group, and
    only links that connect something new leave a group.
    """
    masks = F.array(*[F.lit(mask) for mask in covering_masks(radius)])
    rows = prints.select("print", F.posexplode(masks).alias("table", "mask")).select(
        F.xxhash64("table", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"), "print"
    )
    sizes = rows.groupBy("bucket").agg(F.min("print").alias("a"), F.max("print").alias("b"), F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes.where("n > 1"), "simhash_buckets")
    pairs = sizes.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")
    chunks = F.ceil(F.col("n") / _CHUNK)
    own = F.pmod(F.xxhash64("print"), chunks)
    dealt = (
        rows.join(sizes.where("n > 2").select("bucket", "n"), "bucket")
        .select("bucket", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("other"))
        .groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("print").alias("members"))
    )
    link = per_text(lambda members: (_spanning_links(members, radius),), "links array<struct<a:bigint,b:bigint>>")
    linked = dealt.select(link("members").alias("made")).select(F.explode("made.links").alias("link")).select("link.*")
    return pairs.union(linked).distinct()


def add_fingerprints(docs: DataFrame, text: str = "text", width: int = 4) -> DataFrame:
    """Add `fingerprint`, the SimHash of each whole text as a long; a null text counts as empty."""
    return with_fields(docs, per_text(lambda data: (simhash(data, width),), "fingerprint long")(utf8(text)))


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", radius: int = 4) -> DataFrame:
    """Group documents whose `fingerprint` columns differ in at most `radius` bits, directly or
    through others.

    Adds component_id, the smallest key of the group, and kept, true for exactly one document
    of each group, the one with that key. Null keys come last; of equal keys any one stays.
    Equal fingerprints are one from the start, so copies cost no comparisons.
    """
    staged = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    staged = stored(staged, "fingerprints").select("*", F.col("row.fingerprint").alias("print"))
    own = F.col(f"row.{key}")
    order = F.struct(own.isNull().alias("missing"), own.alias("key"), F.col("place").alias("place"))
    prints = stored(staged.groupBy("print").agg(F.min(order).alias("first")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(prints.select("print"), radius))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    grouped = rooted.select("print", "root").join(firsts, "root").select("print", "first")
    old = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("component_id", "kept")]
    return staged.join(grouped, "print").select(
        *old, F.col("first.key").alias("component_id"), (F.col("place") == F.col("first.place")).alias("kept")
    )
