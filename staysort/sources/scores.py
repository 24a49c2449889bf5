"""Score files: one score per line, six decimals, in the row order of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.operators.ordinal import with_ordinal
from staysort.session import stored

#: What a score line may hold, in lower case.
_NUMBER = r"^(nan|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)$"


def spell_score(score: Column) -> Column:
    """Six digits after the point, no exponent; NaN or missing gives `nan`."""
    s = score.cast("double")
    return F.when(s.isNull() | F.isnan(s), F.lit("nan")).otherwise(F.format_string("%.6f", s))


def score_lines(scores: DataFrame, order_by: list[str], score: str = "score") -> DataFrame:
    """line_no (1-based place in `order_by` order) and the spelled score."""
    numbered = with_ordinal(scores, order_by, name="_ord")
    return numbered.select(
        (F.col("_ord") + 1).cast("long").alias("line_no"), spell_score(F.col(score)).alias("line")
    )


def write_score_file(lines: DataFrame, path: str) -> None:
    """Write a folder of text files; read in the order of their names, the lines follow line_no."""
    lines.orderBy("line_no").select("line").write.mode("overwrite").text(path)


class NotAligned(ValueError):
    """Scores and the rows they were made for do not pair up one to one."""


def read_score_file(spark: SparkSession, path: str) -> DataFrame:
    """line_no (1-based, in file order) and score of a score file or folder of parts.

    Nothing is sorted: Spark reads a file in splits, and a line's number is its place in its split
    plus the lines of all splits before it, in the order of file names. White space around a number
    doesn't matter; `nan` in any case gives NaN, and a line that is no number, even an empty one,
    raises ValueError.
    """
    # Written out once, so that both passes see the same row ids; the text itself is short.
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
        F.lower(F.btrim("value", F.lit(" \t\r\f\v"))).alias("value"),
    )
    lines = stored(lines, "score_lines")
    wrong = ~F.col("value").rlike(_NUMBER)
    splits = lines.groupBy("file", "start").agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("n"), F.min(F.when(wrong, F.col("value"))).alias("wrong")
    )
    offsets, total = [], 0
    for split in sorted(splits.collect(), key=lambda s: (s["file"], s["start"])):  # one row per split
        if split["wrong"] is not None:
            raise ValueError(f"{split['file']} holds a line that is no number: {split['wrong'][:50]!r}")
        offsets.append((split["file"], split["start"], total - split["first"] + 1))
        total += split["n"]
    before = spark.createDataFrame(offsets, "file string, start long, offset long")
    return lines.join(F.broadcast(before), ["file", "start"]).select(
        (F.col("row") + F.col("offset")).alias("line_no"), F.col("value").cast("double").alias("score")
    )


def attach_by_line(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Pair score line i with the row whose `line_no` is i.

    Raises NotAligned when the two counts differ: a shifted file would silently attach every
    score to the wrong row.
    """
    n_rows, n_scores = rows.count(), scores.count()
    if n_rows != n_scores:
        raise NotAligned(f"{n_rows} rows but {n_scores} scores")
    return rows.join(scores, "line_no")


def attach_by_position(rows: DataFrame, scores: DataFrame, order_by: list[str]) -> DataFrame:
    """Pair score line i with row i of `rows` in `order_by` order; see `attach_by_line`."""
    numbered = with_ordinal(rows, order_by, name="_ord").withColumn("line_no", F.col("_ord") + 1)
    return attach_by_line(numbered, scores).drop("_ord")
