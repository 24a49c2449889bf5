"""Writers for ranked results and prepared tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_ranked_csv(
    ranked: DataFrame,
    path: str,
    *,
    query: str = "srch_id",
    item: str = "prop_id",
    rank: str = "rank",
    partitions: int | None = None,
) -> None:
    """Write `query,item` CSV with a header, ordered by query then rank, without the score
    or an index. Range partitions on the query keep each search in one part file and
    name the parts in query order."""
    n = partitions or int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        ranked.repartitionByRange(n, query)
        .sortWithinPartitions(query, rank)
        .select(query, item)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a table as Parquet (no index column is ever added)."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header and no index column (for tools that read CSV)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions of a table, oldest first."""
    jvm = spark._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(f"{path.rstrip('/')}/{status.getPath().getParent().getName()}" for status in found)


def replace_table(df: DataFrame, path: str) -> str:
    """Write `df` as a new version under `path` and return its folder.

    Versions are numbered, and Spark marks one as complete by its last step. Readers open the
    newest complete version, so at any moment, also after a crash, they see the old or the new
    table. Older versions stay until a retention job removes them.
    """
    versions = _versions(df.sparkSession, path)
    number = int(versions[-1].rpartition("/v-")[2].split("-")[0]) + 1 if versions else 1
    version = f"{path.rstrip('/')}/v-{number:012d}-{uuid.uuid4().hex}"
    df.write.parquet(version)
    return version


def current_table(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version of a table written by `replace_table`."""
    versions = _versions(spark, path)
    return versions[-1] if versions else None
