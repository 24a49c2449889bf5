"""Cases that depend on a log's size, order or damage. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from staysort.operators.profiling import correlation_matrix
from staysort.operators.rates import attach_rates_fitted
from staysort.operators.sampling import NotEnoughRows, balance_searches, split_searches
from staysort.plans.preparation import balance_size
from staysort.sources.ranking_text import parse_ranking_lines
from staysort.sources.sinks import current_table, replace_table


def test_correlation_survives_one_absurd_value(spark):
    rows = [(5_000_000.0, None, 1.0)] + [(100.0 + i, float(i), 1.0) for i in range(1000)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    for part in (df.coalesce(1), df.repartition(7)):
        found = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in correlation_matrix(part, ["a", "b", "c"]).collect()}
        assert found[("b", "a")] == (1000, pytest.approx(1.0))
        assert found[("c", "a")] == (1001, None)


def test_balancing_takes_the_smaller_class_or_exactly_n(spark):
    rows = [(i, int(i < 4)) for i in range(10)]
    df = spark.createDataFrame(rows, "srch_id long, booking_bool int")
    assert balance_size(df) == 4
    assert balance_searches(df, 4).count() == 8
    with pytest.raises(NotEnoughRows):
        balance_searches(df, 5).count()


def test_ranking_lines_with_blank_and_comment_lines(spark):
    lines = ["\t ", "", "# a comment", "1 qid:3 1:0.5 2:2 # end", " \t0 qid:4 3:1\t"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    found = sorted((r["qid"], r["label"], r["features"]) for r in parse_ranking_lines(df, 3).collect())
    assert found == [(3, 1.0, [0.5, 2.0, 0.0]), (4, 0.0, [0.0, 0.0, 1.0])]
    with pytest.raises(Exception, match="feature index above 2"):
        parse_ranking_lines(df, 2).collect()


def test_unfinished_version_leaves_the_table_as_it_was(spark, scratch_dir):
    path = f"{scratch_dir}/rates"
    assert current_table(spark, path) is None
    for n in (1, 2):
        replace_table(spark.range(n), path)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v-000000000003-x")
    assert spark.read.parquet(current_table(spark, path)).count() == 2


def test_small_fitted_rates_do_not_shuffle_the_log(spark):
    log = spark.range(1000).select((F.col("id") % 7).alias("prop_id"), F.lit(0).alias("booking_bool"), F.lit(1).alias("click_bool"))
    plan = attach_rates_fitted(log)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rows_are_not_shuffled_to_learn_their_side(spark):
    log = spark.range(1000).select((F.col("id") % 30).alias("srch_id"), "id")
    sided = split_searches(log)
    plan = sided._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert {r["srch_id"] for r in sided.where("side = 'validation'").collect()} == {9, 18, 27}
