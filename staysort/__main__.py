"""Command-line entry: `python -m staysort JOB --help`."""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from staysort.models.lambdamart import LambdaMARTParams
from staysort.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staysort", description="Search-log learning-to-rank jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    def add(name, help_text, *args):
        p = sub.add_parser(name, help=help_text)
        for a in args:
            p.add_argument(*a[0], **a[1])
        return p

    add("prepare-train", "clean, derive features and labels, write the training table",
        (["--input"], {"required": True}), (["--output"], {"required": True}),
        (["--state-out"], {}), (["--balance"], {"type": int}))
    add("prepare-baseline", "balance searches and write the baseline table",
        (["--input"], {"required": True}), (["--output"], {"required": True}), (["--balance"], {"type": int}))
    add("rank-linear", "fit the elastic net and write each search's ranked hotels",
        (["--train"], {"required": True}), (["--holdout"], {"required": True}), (["--output"], {"required": True}))
    add("prepare-holdout", "prepare the holdout log with stored hotel rates",
        (["--input"], {"required": True}), (["--rates"], {"required": True}),
        (["--output"], {"required": True}), (["--state"], {}))
    add("store-rates", "store per-hotel booking and click percentages",
        (["--input"], {"required": True}), (["--output"], {"required": True}))
    add("refresh-rates", "upsert the stored hotel rates with a log's rates",
        (["--table"], {"required": True}), (["--input"], {"required": True}))
    add("quarantine", "split valid rows from rows that break log rules",
        (["--input"], {"required": True}), (["--clean-out"], {"required": True}),
        (["--quarantine-out"], {"required": True}))
    add("dedupe", "drop exact repeated rows",
        (["--input"], {"required": True}), (["--output"], {"required": True}))
    add("export-ranking", "write a prepared table as ranking-dataset text",
        (["--input"], {"required": True}), (["--output"], {"required": True}),
        (["--holdout"], {"action": "store_true"}))
    add("split-ranking", "split ranking-dataset lines by query",
        (["--input"], {"required": True}), (["--train-out"], {"required": True}),
        (["--valid-out"], {"required": True}))
    add("train-rank", "fit the NDCG@5 ranker and write each search's ranked hotels",
        (["--lines"], {"required": True}), (["--holdout"], {"required": True}),
        (["--output"], {"required": True}), (["--state"], {}),
        (["--max-trees"], {"type": int, "default": 2000}), (["--patience"], {"type": int, "default": 100}),
        (["--learning-rate"], {"type": float, "default": 0.02}),
        (["--max-leaves"], {"type": int, "default": 10}))
    add("save-ranker", "train the ranker on a raw log and save it with all that scoring needs",
        (["--input"], {"required": True}), (["--output"], {"required": True}),
        (["--max-trees"], {"type": int, "default": 2000}), (["--patience"], {"type": int, "default": 100}))
    add("rank-log", "rank the searches of a new raw log with a saved ranker alone",
        (["--ranker"], {"required": True}), (["--input"], {"required": True}), (["--output"], {"required": True}))
    add("rank-scores", "rank holdout hotels by saved scores",
        (["--scores"], {"required": True}), (["--holdout"], {"required": True}),
        (["--output"], {"required": True}))
    add("rank-score-file", "rank exported holdout lines by an outside model's score file",
        (["--keys"], {"required": True}), (["--scores"], {"required": True}), (["--output"], {"required": True}))
    add("write-scores", "write saved scores as a six-decimal score file",
        (["--scores"], {"required": True}), (["--output"], {"required": True}))
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"staysort-{args.job}").getOrCreate()
    if args.job == "prepare-train":
        jobs.prepare_train_job(spark, args.input, args.output, args.state_out, args.balance)
    elif args.job == "prepare-baseline":
        jobs.prepare_baseline_job(spark, args.input, args.output, args.balance)
    elif args.job == "rank-linear":
        jobs.rank_elastic_net_job(spark, args.train, args.holdout, args.output)
    elif args.job == "prepare-holdout":
        jobs.prepare_holdout_job(spark, args.input, args.rates, args.output, args.state)
    elif args.job == "store-rates":
        jobs.store_rates_job(spark, args.input, args.output)
    elif args.job == "refresh-rates":
        jobs.refresh_rates_job(spark, args.table, args.input)
    elif args.job == "quarantine":
        jobs.quarantine_job(spark, args.input, args.clean_out, args.quarantine_out)
    elif args.job == "dedupe":
        jobs.dedupe_job(spark, args.input, args.output)
    elif args.job == "export-ranking":
        jobs.export_ranking_job(spark, args.input, args.output, args.holdout)
    elif args.job == "split-ranking":
        jobs.split_ranking_job(spark, args.input, args.train_out, args.valid_out)
    elif args.job == "train-rank":
        params = LambdaMARTParams(
            max_trees=args.max_trees,
            patience=args.patience,
            learning_rate=args.learning_rate,
            max_leaves=args.max_leaves,
        )
        jobs.train_and_rank_job(spark, args.lines, args.holdout, args.output, params, state_path=args.state)
    elif args.job == "save-ranker":
        params = LambdaMARTParams(max_trees=args.max_trees, patience=args.patience)
        jobs.save_ranker_job(spark, args.input, args.output, params)
    elif args.job == "rank-log":
        jobs.rank_log_job(spark, args.ranker, args.input, args.output)
    elif args.job == "rank-scores":
        jobs.rank_scores_job(spark, args.scores, args.holdout, args.output)
    elif args.job == "rank-score-file":
        jobs.rank_score_file_job(spark, args.keys, args.scores, args.output)
    elif args.job == "write-scores":
        jobs.write_scores_job(spark, args.scores, args.output)


if __name__ == "__main__":
    main()
