"""The ranking-dataset text format: `label qid:Q i:v i:v ...`.

Indices are 1-based, features equal to 0 are left out, and anything from the first
`#` on is a comment. Parsing and writing are column expressions (split, regexp,
map_from_entries, transform), so the text never goes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysort.schema import FEATURES


def _body(line: Column) -> Column:
    """The line without its comment and outer white space; a pattern would be tried at every blank inside."""
    return F.btrim(F.substring_index(line, "#", 1), F.lit(" \t\n\x0b\f\r"))


def parse_sparse(lines: DataFrame, line: str = "line") -> DataFrame:
    """qid, label and a map index -> value per non-empty line; comment-only lines vanish."""
    body = _body(F.col(line))
    tokens = F.split(body, r"\s+")
    pairs = F.filter(tokens, lambda t: t.contains(":") & ~t.startswith("qid:"))
    entries = F.transform(
        pairs,
        lambda t: F.struct(
            F.substring_index(t, ":", 1).cast("int").alias("key"),
            F.substring_index(t, ":", -1).cast("double").alias("value"),
        ),
    )
    return (
        lines.select(body.alias("_body"), tokens.alias("_tokens"), entries.alias("_entries"))
        .where(F.length("_body") > 0)
        .select(
            F.regexp_extract("_body", r"qid:(-?\d+)", 1).try_cast("long").alias("qid"),
            F.col("_tokens")[0].try_cast("double").alias("label"),
            F.map_from_entries("_entries").alias("sparse"),
        )
    )


def densify(sparse: DataFrame, n_features: int, column: str = "sparse") -> DataFrame:
    """Replace the index map by a dense array of `n_features` doubles (absent = 0).

    One lookup expression per index, all reading the map built by the previous
    projection (a lambda over a sequence would rebuild the map for every index). An index above
    `n_features` is an error.
    """
    m = F.col(column)
    dense = F.array(*[F.coalesce(F.try_element_at(m, F.lit(i)), F.lit(0.0)) for i in range(1, n_features + 1)])
    beyond = F.array_max(F.map_keys(m)) > n_features
    wrong = F.raise_error(F.lit(f"a line has a feature index above {n_features}"))
    return sparse.withColumn("features", F.when(beyond, wrong).otherwise(dense)).drop(column)


def parse_ranking_lines(lines: DataFrame, n_features: int | None = None, line: str = "line") -> DataFrame:
    """qid, label and a dense feature array per line.

    The array length is `n_features`, or when omitted the largest index in the whole
    input (one aggregate over the parsed rows).
    """
    sparse = parse_sparse(lines, line)
    if n_features is None:
        top = sparse.select(F.array_max(F.map_keys("sparse")).alias("m")).agg(F.max("m")).first()[0]
        n_features = int(top or 0)
    return densify(sparse, n_features).select("qid", "label", "features")


def _spell(value: Column) -> Column:
    """A double spelled so that reading it back gives the same double."""
    v = value.cast("double")
    whole = (v == F.floor(v)) & (F.abs(v) < F.lit(1e15))
    return F.when(whole, v.cast("long").cast("string")).otherwise(v.cast("string"))


def format_line(
    label: Column, qid: Column, features: Sequence[str] = FEATURES
) -> Column:
    """`label qid:Q` followed by ` i:v` for every feature that is present and not 0."""
    parts = [
        F.when(
            F.col(c).isNotNull() & (F.col(c).cast("double") != 0),
            F.concat(F.lit(f" {i}:"), _spell(F.col(c))),
        ).otherwise(F.lit(""))
        for i, c in enumerate(features, start=1)
    ]
    return F.concat(label.cast("string"), F.lit(" qid:"), qid.cast("string"), *parts)


def ranking_lines(
    prepared: DataFrame,
    label: str | None = "score",
    query: str = "srch_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """qid, label, any `keep` columns and the text line of each prepared row.

    With `label` None, every line gets the placeholder label 0 (data to be scored).
    """
    lab = F.col(label).cast("int") if label else F.lit(0)
    return prepared.select(
        F.col(query).cast("long").alias("qid"),
        *keep,
        lab.alias("label"),
        format_line(lab, F.col(query)).alias("line"),
    )


def write_ranking_lines(
    lines: DataFrame, path: str, partitions: int | None = None, order: Sequence[str] = ()
) -> None:
    """Write the lines as text files, each query's lines together and queries ascending,
    the lines of a query by the `order` columns.

    A range partitioning on qid keeps every query inside one file and orders the part
    files, so the folder read in file-name order is sorted by qid.
    """
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartitionByRange(n, "qid")
        .sortWithinPartitions("qid", *order)
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def qid_of(line: Column) -> Column:
    """The integer after `qid:`."""
    return F.regexp_extract(line, r"qid:(-?\d+)", 1).try_cast("long")
