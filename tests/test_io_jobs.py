"""Readers, writers and path-based jobs: exact round trips and written order."""

import glob
import math

import pytest
from pyspark.sql import functions as F

from staysort.plans import jobs, tables
from staysort.plans.preparation import prepare_train_table
from staysort.schema import FEATURES, IMPRESSION_COLUMNS
from staysort.sources import ranking_text, scores, sinks
from staysort.sources.tables import SchemaMismatch, read_impressions, read_impressions_csv


def _lines_in_file_order(folder):
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path) as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def test_ranking_lines_round_trip_exactly(spark, data_root, scratch_dir):
    prepared = prepare_train_table(spark, f"{data_root}/sf0.001")
    lines = ranking_text.ranking_lines(prepared, "score")
    ranking_text.write_ranking_lines(lines, f"{scratch_dir}/lines", partitions=3)
    written = _lines_in_file_order(f"{scratch_dir}/lines")
    qids = [int(line.split()[1][4:]) for line in written]
    assert qids == sorted(qids)
    assert all(" 0:" not in line and not line.endswith(" ") for line in written)
    back = ranking_text.parse_ranking_lines(spark.read.text(f"{scratch_dir}/lines").withColumnRenamed("value", "line"), len(FEATURES))
    expected = prepared.select(
        F.col("srch_id").alias("qid"),
        F.col("score").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
    )
    assert sorted(map(repr, back.collect())) == sorted(map(repr, expected.collect()))


def test_parse_ignores_comments_and_blank_lines(spark):
    # Made-up lines for the test; the comment text is arbitrary.
    rows = [("5 qid:1 1:0.5 3:2 # note 4:9",), ("# only a comment",), ("   ",), ("0 qid:2 2:1.5",)]
    df = spark.createDataFrame(rows, "line string")
    got = sorted(tuple(r) for r in ranking_text.parse_ranking_lines(df).collect())
    assert got == [(1, 5.0, [0.5, 0.0, 2.0]), (2, 0.0, [0.0, 1.5, 0.0])]


def test_score_file_round_trip(spark, scratch_dir):
    data = [(2, 1, 0.5), (1, 2, -2.0), (1, 1, float("nan")), (3, 3, 1234567.1234565), (1, 3, None)]
    df = spark.createDataFrame(data, "srch_id long, prop_id long, score double")
    lines = scores.score_lines(df, ["srch_id", "prop_id"])
    scores.write_score_file(lines, f"{scratch_dir}/scores")
    files = glob.glob(f"{scratch_dir}/scores/part-*")
    assert len(files) == 1
    text = open(files[0]).read().splitlines()
    assert text == ["nan", "-2.000000", "nan", "0.500000", "1234567.123457"]
    back = scores.read_score_file(spark, f"{scratch_dir}/scores").orderBy("line_no").collect()
    assert [r.line_no for r in back] == [1, 2, 3, 4, 5]
    assert back[1].score == -2.0 and math.isnan(back[0].score)


def test_positional_attach_over_several_files(spark, scratch_dir):
    n = 500
    rows = spark.createDataFrame([(i // 7, i % 7, float(i)) for i in range(n)], "srch_id long, prop_id long, v double")
    lines = scores.score_lines(rows.withColumnRenamed("v", "score"), ["srch_id", "prop_id"])
    lines.repartitionByRange(4, "line_no").sortWithinPartitions("line_no").select("line").write.text(f"{scratch_dir}/parts")
    assert len(glob.glob(f"{scratch_dir}/parts/part-*")) > 1
    saved = scores.read_score_file(spark, f"{scratch_dir}/parts")
    attached = scores.attach_by_position(rows, saved, ["srch_id", "prop_id"])
    assert all(r.v == r.score for r in attached.collect())
    with pytest.raises(ValueError):
        scores.attach_by_position(rows.limit(10), saved, ["srch_id", "prop_id"])


def test_score_lines_are_numbered_without_a_sort(spark, scratch_dir):
    lines = [" 0.5 ", "-2", "NaN\t", "1e3", ".25", "7."] * 40
    # Many files, some empty, and splits of a few bytes: the lines keep their order.
    bounds = [0, 1, 1, 60, 61, 200, len(lines)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        with open(f"{scratch_dir}/answer-{i:03d}.txt", "w") as file:
            file.write("\n".join(lines[a:b]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        read = scores.read_score_file(spark, scratch_dir)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "Sort " not in plan and "Exchange rangepartitioning" not in plan
    got = [r["score"] for r in read.orderBy("line_no").collect()]
    assert [r["line_no"] for r in read.orderBy("line_no").collect()] == list(range(1, len(lines) + 1))
    assert str(got) == str([float(x) for x in lines])


@pytest.mark.parametrize("wrong", ["", "0.5x", "1 2", "inf"])
def test_score_lines_that_are_no_numbers_are_refused(spark, scratch_dir, wrong):
    with open(f"{scratch_dir}/answer.txt", "w") as file:
        file.write(f"0.5\n{wrong}\n0.25\n")
    with pytest.raises(ValueError, match="no number"):
        scores.read_score_file(spark, f"{scratch_dir}/answer.txt")


def test_outside_scores_rank_the_exported_holdout(spark, data_root, scratch_dir):
    """From the command line: prepare, export, an outside model's answer, rank."""
    from staysort.__main__ import main

    folder, run = f"{data_root}/sf0.001", scratch_dir
    main(["prepare-holdout", "--input", f"{folder}/holdout_impressions.parquet",
          "--rates", f"{folder}/hotel_rates.parquet", "--output", f"{run}/prepared"])
    main(["export-ranking", "--holdout", "--input", f"{run}/prepared", "--output", f"{run}/lines"])
    keys = spark.read.parquet(f"{run}/lines_keys").orderBy("line_number").collect()
    answer = [float((k.qid * 7 + k.prop_id * 13) % 11) for k in keys]
    with open(f"{run}/answer.txt", "w") as file:
        file.writelines(f"{a}\n" for a in answer)
    main(["rank-score-file", "--keys", f"{run}/lines_keys", "--scores", f"{run}/answer.txt", "--output", f"{run}/ranked"])
    best = {(k.qid, k.prop_id): a for k, a in zip(keys, answer, strict=True)}
    expected = [key for key, _ in sorted(best.items(), key=lambda x: (x[0][0], -x[1], x[0][1]))]
    files = [open(path).read().splitlines() for path in sorted(glob.glob(f"{run}/ranked/part-*"))]
    assert [tuple(map(int, line.split(","))) for lines in files for line in lines[1:]] == expected
    with open(f"{run}/answer.txt", "a") as file:
        file.write("1.0\n")
    with pytest.raises(scores.NotAligned):
        main(["rank-score-file", "--keys", f"{run}/lines_keys", "--scores", f"{run}/answer.txt", "--output", f"{run}/none"])
    assert not glob.glob(f"{run}/none*")


def test_csv_reader_drops_leaked_index_and_reads_nan(spark, data_root, scratch_dir):
    raw = read_impressions(spark, f"{data_root}/sf0.001/search_impressions.parquet").limit(50)
    with_index = raw.select(F.monotonically_increasing_id().alias("Unnamed: 0"), "*")
    with_index.coalesce(1).write.option("header", True).csv(f"{scratch_dir}/log.csv")
    back = read_impressions_csv(spark, f"{scratch_dir}/log.csv")
    assert tuple(back.columns) == IMPRESSION_COLUMNS
    assert back.count() == 50


def test_declared_schema_rejects_other_types(spark, scratch_dir):
    bad = spark.createDataFrame([("x", 1)], "srch_id string, prop_id long")
    bad.write.parquet(f"{scratch_dir}/bad.parquet")
    with pytest.raises(SchemaMismatch):
        read_impressions(spark, f"{scratch_dir}/bad.parquet")


def test_replace_table_switches_versions(spark, scratch_dir):
    path = f"{scratch_dir}/rates"
    v1 = sinks.replace_table(spark.createDataFrame([(1, 0.0, 1.0)], "prop_id long, booked_percentage double, clicked_percentage double"), path)
    v2 = sinks.replace_table(spark.createDataFrame([(2, 5.0, 6.0)], "prop_id long, booked_percentage double, clicked_percentage double"), path)
    assert v1 != v2 and sinks.current_table(spark, path) == v2
    assert [r.prop_id for r in spark.read.parquet(sinks.current_table(spark, path)).collect()] == [2]


def test_prepare_jobs_write_tables_and_reuse_state(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.001"
    state = jobs.prepare_train_job(
        spark, f"{d}/search_impressions.parquet", f"{scratch_dir}/train", f"{scratch_dir}/state"
    )
    written = spark.read.parquet(f"{scratch_dir}/train")
    assert "_c0" not in written.columns and written.count() > 0
    assert jobs.load_state(spark, f"{scratch_dir}/state") == state
    jobs.prepare_holdout_job(
        spark, f"{d}/holdout_impressions.parquet", f"{d}/hotel_rates.parquet", f"{scratch_dir}/holdout",
        f"{scratch_dir}/state",
    )
    assert spark.read.parquet(f"{scratch_dir}/holdout").count() > 0


def test_quarantine_job_splits_every_row(spark, data_root, scratch_dir):
    src = f"{data_root}/odd/search_impressions.parquet"
    jobs.quarantine_job(spark, src, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    good = spark.read.parquet(f"{scratch_dir}/clean").count()
    bad = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert good + bad.count() == read_impressions(spark, src).count()
    assert "reason" in bad.columns


def test_rank_scores_job_stops_when_not_aligned(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.001"
    held = tables.holdout(spark, d)
    pairs = held.select("srch_id", "prop_id").distinct().count()
    saved = tables.ranker_scores(spark, d)
    if saved.count() == pairs:
        jobs.rank_scores_job(spark, f"{d}/ranker_scores.parquet", f"{d}/holdout_impressions.parquet", f"{scratch_dir}/out")
        assert glob.glob(f"{scratch_dir}/out/part-*")
    saved.limit(3).write.parquet(f"{scratch_dir}/few.parquet")
    with pytest.raises(jobs.NotAligned):
        jobs.rank_scores_job(spark, f"{scratch_dir}/few.parquet", f"{d}/holdout_impressions.parquet", f"{scratch_dir}/out2")


def test_command_line_writes_rates_csv(spark, data_root, scratch_dir):
    from staysort.__main__ import main

    main(["store-rates", "--input", f"{data_root}/sf0.001/search_impressions.parquet", "--output", f"{scratch_dir}/rates.csv"])
    back = spark.read.option("header", True).csv(f"{scratch_dir}/rates.csv")
    assert back.columns == ["prop_id", "booked_percentage", "clicked_percentage"]
    assert back.count() == tables.impressions(spark, f"{data_root}/sf0.001").select("prop_id").distinct().count()


def test_command_line_train_rank(spark, data_root, scratch_dir):
    from staysort.__main__ import main

    d = f"{data_root}/sf0.01"
    main(["prepare-holdout", "--input", f"{d}/holdout_impressions.parquet", "--rates", f"{d}/hotel_rates.parquet",
          "--output", f"{scratch_dir}/holdout"])
    main(["train-rank", "--lines", f"{d}/ranking_lines.parquet", "--holdout", f"{scratch_dir}/holdout",
          "--output", f"{scratch_dir}/ranked", "--state", f"{scratch_dir}/state.json", "--max-trees", "2",
          "--patience", "2"])
    ranked = spark.read.option("header", True).csv(f"{scratch_dir}/ranked")
    assert ranked.columns == ["srch_id", "prop_id"]
    assert ranked.count() == spark.read.parquet(f"{scratch_dir}/holdout").select("srch_id", "prop_id").distinct().count()


def test_linear_ranking_baseline_and_numbered_lines(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.001"
    log = f"{d}/search_impressions.parquet"
    jobs.prepare_train_job(spark, log, f"{scratch_dir}/train")
    jobs.prepare_holdout_job(spark, f"{d}/holdout_impressions.parquet", f"{d}/hotel_rates.parquet", f"{scratch_dir}/holdout")
    jobs.rank_elastic_net_job(spark, f"{scratch_dir}/train", f"{scratch_dir}/holdout", f"{scratch_dir}/linear")
    holdout = spark.read.parquet(f"{scratch_dir}/holdout")
    ranked = spark.read.option("header", True).csv(f"{scratch_dir}/linear")
    assert ranked.columns == ["srch_id", "prop_id"]
    assert ranked.count() == holdout.select("srch_id", "prop_id").distinct().count()

    jobs.prepare_baseline_job(spark, log, f"{scratch_dir}/baseline", 5)
    assert spark.read.parquet(f"{scratch_dir}/baseline").select("srch_id").distinct().count() == 10

    jobs.export_ranking_job(spark, f"{scratch_dir}/holdout", f"{scratch_dir}/lines", holdout=True)
    lines = [x for path in sorted(glob.glob(f"{scratch_dir}/lines/part-*")) for x in open(path).read().splitlines()]
    keys = spark.read.parquet(f"{scratch_dir}/lines_keys").orderBy("line_number").collect()
    assert [k.line_number for k in keys] == list(range(len(lines)))
    assert all(f" qid:{k.qid} " in line + " " for k, line in zip(keys, lines, strict=True))
