"""Seeded exact sampling and splits that do not depend on partitioning.

`sample`, `rand` and `randomSplit` give counts that vary and choices that change with
the partitioning. Here every candidate gets a seeded 64-bit hash of its identity, the
candidates are numbered in hash order by a distributed rank (`with_ordinal`), and the
first n are taken. Same input, seed and n give the same choice on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysort.operators.ordinal import ordinal_and_count, with_ordinal
from staysort.session import stored


class NotEnoughRows(ValueError):
    """Fewer candidates than the exact sample size asked for."""


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def draw_order(seed: int, identity: list[str]) -> list[Column]:
    """Sort keys of a seeded draw: a 64-bit hash of the seed and the row identity, then a
    second independent 64-bit hash (or the identity itself when it is one or two
    columns), so distinct rows tie with negligible probability at any size and the sort
    stays two or three narrow keys wide."""
    first = seeded_hash(seed, *identity)
    if len(identity) <= 2:
        return [first, *[F.col(c) for c in identity]]
    return [first, seeded_hash(seed ^ 0x5DEECE66D, *identity)]


def take_exact(
    candidates: DataFrame, n: int, seed: int, identity: list[str], name: str = "_pick"
) -> DataFrame:
    """Exactly `n` rows of `candidates`, chosen by seeded hash of `identity`.

    Raises NotEnoughRows when there are fewer than n candidates.
    """
    numbered, total = ordinal_and_count(candidates, draw_order(seed, identity), name=name)
    if total < n:
        raise NotEnoughRows(f"asked for {n} rows, only {total} available")
    return numbered.where(F.col(name) < n).drop(name)


def sample_searches(df: DataFrame, n: int, seed: int, query: str = "srch_id") -> DataFrame:
    """Exactly `n` distinct query ids, each once, chosen from `seed`."""
    ids = df.select(query).where(F.col(query).isNotNull()).distinct()
    return take_exact(ids, n, seed, [query])


def search_bookings(df: DataFrame, query: str = "srch_id") -> DataFrame:
    """Per query: rows with booking_bool = 1."""
    return df.groupBy(query).agg(F.count_if(F.col("booking_bool") == 1).alias("bookings"))


def balance_searches(
    df: DataFrame,
    n: int = 30000,
    seed_booked: int = 22,
    seed_unbooked: int = 13,
    query: str = "srch_id",
) -> DataFrame:
    """All rows of n searches with exactly one booking and n with none.

    Searches stay whole; those with two or more bookings never appear. Fails when a
    class has fewer than n searches.
    """
    totals = search_bookings(df, query)
    booked = take_exact(totals.where(F.col("bookings") == 1).select(query), n, seed_booked, [query])
    unbooked = take_exact(
        totals.where(F.col("bookings") == 0).select(query), n, seed_unbooked, [query]
    )
    chosen = booked.unionByName(unbooked)
    return df.join(chosen, query, "left_semi")


def mark_drawn(df: DataFrame, size: Callable[[int], int], seed: int, name: str = "drawn") -> DataFrame:
    """Add the boolean `name`: true for exactly size(number of rows) rows, drawn from `seed`.

    The rows with the smallest seeded hashes are drawn. Counts per hash range (at most
    65,536) tell in which range the border lies; only the hashes of that range are put in
    order to find it, and all rows are then labelled where they are. Should copies of one
    row lie across the border, these copies alone are numbered. Reads `df` three times.
    """
    keys = [seeded_hash(seed, *df.columns), seeded_hash(seed ^ 0x5DEECE66D, *df.columns)]
    hashed = df.select("*", F.struct(keys[0].alias("first"), keys[1].alias("second")).alias("_draw"))
    place = F.shiftright("_draw.first", 48)
    counts = {r["place"]: r["count"] for r in hashed.groupBy(place.alias("place")).count().collect()}
    total = sum(counts.values())
    left = size(total)
    if left > total:
        raise NotEnoughRows(f"asked for {left} rows, only {total} available")
    if left == total:
        return df.withColumn(name, F.lit(True))
    for border in sorted(counts):
        if left < counts[border]:
            break
        left -= counts[border]
    ordered = with_ordinal(hashed.where(place == border).select("_draw"), ["_draw"], name="_place")
    cut = ordered.where(F.col("_place") == left).first()["_draw"]
    cut = F.struct(F.lit(cut["first"]).alias("first"), F.lit(cut["second"]).alias("second"))
    copies = ordered.where((F.col("_draw") == cut) & (F.col("_place") < left)).count()
    if not copies:
        return hashed.withColumn(name, F.col("_draw") < cut).drop("_draw")
    across = with_ordinal(hashed.where(F.col("_draw") == cut), ["_draw"], name="_place")
    return (
        hashed.where(F.col("_draw") != cut).withColumn(name, F.col("_draw") < cut).drop("_draw")
        .unionByName(across.withColumn(name, F.col("_place") < copies).drop("_draw", "_place"))
    )


def balance_rows(df: DataFrame, seed: int = 123) -> DataFrame:
    """All booked rows plus as many unbooked rows, drawn from `seed` without replacement."""
    booked = df.where(F.col("booking_bool") == 1)
    m = booked.count()
    drawn = mark_drawn(df.where(F.col("booking_bool") == 0), lambda total: m, seed, "_drawn")
    return booked.unionByName(drawn.where("_drawn").drop("_drawn"))


def split_rows(
    df: DataFrame, test_fraction: float = 0.33, seed: int = 13, side: str = "side"
) -> DataFrame:
    """Add `side`: exactly ceil(test_fraction * n) rows are 'test', the rest 'train'."""
    marked = mark_drawn(df, lambda total: math.ceil(test_fraction * total), seed, "_test")
    return marked.withColumn(side, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def every_ninth(ordinal: Column, step: int = 9) -> Column:
    """Validation when the 0-based ordinal k is positive and a multiple of `step`."""
    return F.when((ordinal > 0) & (ordinal % step == 0), F.lit("validation")).otherwise(
        F.lit("train")
    )


def split_searches(
    df: DataFrame, query: str = "srch_id", step: int = 9, side: str = "side"
) -> DataFrame:
    """Add `side` by query: number distinct query ids ascending from 0 and send every
    `step`-th (k > 0, k mod step = 0) to validation. A query is never cut.

    The sides are stored first: Spark then knows their size, and does not shuffle the rows if it is small."""
    ids = df.select(query).distinct()
    numbered = with_ordinal(ids, [query], name="_k")
    sides = stored(numbered.select(query, every_ninth(F.col("_k"), step).alias(side)), "sides")
    return df.join(sides, query, "left")
