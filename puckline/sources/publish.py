"""Publishing report tables: one named destination per report, overwritten
at each run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the published destinations, by report.
PUBLISHED_NAMES = {
    "season_report": "full_season",
    "recent_report": "five_gp",
    "skater_directory": "data_validation",
    "team_report": "team_xg_data",
    "five_on_five_share": "five_game_oi_xg_perc",
}


# Row order of each published table: the skater tables by adjusted-xG rank and
# position, the directory by name, teams by code, five-on-five shares from
# the highest. Missing values sort last; the skater or team ID breaks ties.
PUBLISHED_ORDER = {
    "full_season": [("i_xg_adjusted_60_rank", "asc"), ("position", "asc"), ("skater_id", "asc")],
    "five_gp": [("i_xg_adjusted_60_rank", "asc"), ("position", "asc"), ("skater_id", "asc")],
    "data_validation": [("skater", "asc"), ("skater_id", "asc")],
    "team_xg_data": [("team", "asc"), ("league", "asc")],
    "five_game_oi_xg_perc": [("oi_xg_perc", "desc"), ("skater_id", "asc")],
}


def published_order(name: str, df: DataFrame) -> DataFrame:
    """Sort a report into its published order (a range-partitioned sort, so
    the file parts hold consecutive ranges)."""
    keys = PUBLISHED_ORDER.get(name)
    if not keys:
        return df
    return df.orderBy(*[
        F.col(c).asc_nulls_last() if how == "asc" else F.col(c).desc_nulls_last() for c, how in keys
    ])


def destination(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def report_publish(reports: dict[str, DataFrame], root: str, fmt: str = "parquet") -> None:
    """Overwrite ``<root>/<name>`` with each report, as Parquet or as CSV with
    a header row. Each report is written by as many tasks as computed it; a
    reader of the destination folder sees the whole table."""
    for name, df in reports.items():
        writer = published_order(name, df).write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(destination(root, name))
        else:
            writer.format(fmt).save(destination(root, name))


def published_manifest(spark: SparkSession, names, root: str, fmt: str = "parquet") -> DataFrame:
    """One row per published destination: its name, path and row count, read
    back from what was written."""
    parts = []
    for name in names:
        path = destination(root, name)
        reader = spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.format(fmt).load(path)
        parts.append(
            reader.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)
