"""Command line: run the daily job, or one query, over a folder of tables.

    python -m puckline daily --tables /data/current --out /data/run [--as-of 2026-01-15] [--rebuild] [--format csv]
    python -m puckline fit-model --tables /data/current --out /data/models/goals [--before 2025-12-15]
    python -m puckline daily --tables /data/current --out /data/run --landed run_attempts --model /data/models/goals
    python -m puckline query season_report --tables /data/current --out /data/reports/season

The Spark session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster, memory and ``spark.checkpoint.dir`` are set the usual way
(``spark-submit --conf ...`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from puckline import jobs
from puckline.config import RunConfig
from puckline.sources.tables import INPUT_TABLES, read_table, read_tables

LANDED_TABLES = ("individual_rates", "on_ice_rates", "skater_games", "skater_bio", "game_schedule")
"""Tables that a run on landed responses builds itself."""


def query_names() -> list[str]:
    return sorted(n[: -len("_table")] for n in dir(jobs) if n.endswith("_table") and callable(getattr(jobs, n)))


def parse_args(argv):
    parser = argparse.ArgumentParser(prog="python -m puckline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="gate, parse, refresh the stores, score, attribute and publish")
    daily.add_argument("--tables", required=True, help="folder holding the input tables")
    daily.add_argument("--out", required=True, help="folder for stores, parsed tables and reports")
    daily.add_argument("--as-of", type=dt.date.fromisoformat, default=RunConfig().as_of, help="run date")
    daily.add_argument("--rebuild", action="store_true", help="rebuild the stores from scratch")
    daily.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="report format")
    daily.add_argument("--landed", metavar="TABLE", help="build rates, logs, names and schedule from this table of landed responses")
    daily.add_argument("--model", help="folder of a stored goal model that scores the season (default: the table shot_scores)")
    daily.add_argument("--distinct-names", action="store_true", help="tell namesakes apart in the reports")
    fit = sub.add_parser("fit-model", help="fit the goal model on the delivered games and store it with its feature step")
    fit.add_argument("--tables", required=True, help="folder holding the input tables")
    fit.add_argument("--out", required=True, help="new folder for the model")
    fit.add_argument("--before", type=dt.date.fromisoformat, help="learn from games dated before this day only")
    query = sub.add_parser("query", help="run one query and write its result as Parquet")
    query.add_argument("name", choices=query_names())
    query.add_argument("--tables", required=True, help="folder holding the input tables")
    query.add_argument("--out", required=True, help="folder to write the result to")
    return parser.parse_args(argv)


def daily_tables(spark: SparkSession, args) -> dict:
    """The tables that a daily run with these arguments reads."""
    names = [n for n in INPUT_TABLES if not (args.landed and n in LANDED_TABLES) and not (args.model and n == "shot_scores")]
    tables = read_tables(spark, args.tables, [n for n in names if n != "landed_attempts"])
    tables["landed_attempts"] = read_table(spark, args.tables, args.landed or "landed_attempts")
    return tables


def main(argv=None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("puckline").getOrCreate()
    if args.command == "fit-model":
        from puckline.plans.scoring import stored_shot_model

        stored_shot_model(jobs.Inputs(spark, args.tables).season_store, args.out, args.before)
        return 0
    if args.command == "daily":
        from puckline.plans.daily import daily_run

        log = daily_run(
            spark, daily_tables(spark, args), args.out, replace(RunConfig(), as_of=args.as_of), rebuild=args.rebuild, fmt=args.format,
            from_landed=args.landed is not None, model=args.model and PipelineModel.load(args.model), distinct_names=args.distinct_names,
        )
        rows = log.collect()
        for r in rows:
            print(f"{r.step}\t{r.name}\t{r.status}\t{r.n_rows if r.n_rows is not None else ''}\t{r.detail or ''}")
        return 1 if any(r.status == "failed" for r in rows) else 0
    getattr(jobs, f"{args.name}_table")(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
