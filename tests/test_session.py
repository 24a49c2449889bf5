"""Work tables and what they leave behind."""

from pathlib import Path

from pyspark.sql import functions as F

from staysort.session import SHUFFLE_CLEANUP_CONF, checkpoint_root, passing, shuffle_cleanup, stored


def folders(spark, job):
    return [p for p in Path(checkpoint_root(spark), "staysort", job).glob("*")]


def test_passing_tables_go_after_use_and_stored_ones_stay(spark):
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with passing(counts, "passing_test") as table:
        assert len(folders(spark, "passing_test")) == 1
        kept = stored(table.where("k < 3"), "stored_test")
    assert folders(spark, "passing_test") == []
    assert sorted(r["k"] for r in kept.collect()) == [0, 1, 2]
    # The frame behind a table can be computed again, also without its first shuffle files.
    assert counts.count() == 7 and spark.conf.get(SHUFFLE_CLEANUP_CONF) == before


def test_tables_written_side_by_side_leave_the_session_as_it_was(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    first, second = shuffle_cleanup(spark), shuffle_cleanup(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == before
