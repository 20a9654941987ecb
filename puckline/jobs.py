"""Job entry points: each takes a Spark session and the folder holding the
input tables, and returns the result as a DataFrame.

These wire the stored tables into the transforms of ``puckline.plans`` with
the default run configuration. Jobs that maintain stores or publish reports
write under a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckline.config import RunConfig
from puckline.plans import attribution, directory, profiles, recent, schedule, season, shots, store, teams
from puckline.sources.tables import materialize, read_table, work_dir

DEFAULT = RunConfig()


class Inputs:
    """Lazily derived tables of one job, each built at most once."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        cfg: RunConfig = DEFAULT,
        persist_shots: bool = False,
        tables: dict[str, DataFrame] | None = None,
        shots_path: str | None = None,
        extra: tuple[str, ...] = (),
    ):
        """``tables`` supplies input tables by name instead of reading them
        from ``root``; ``season_store`` and ``lineup_store`` may be among
        them, for stores that are already kept elsewhere. The shared shot
        table, with any ``extra`` columns of the store, is written to the new
        folder ``shots_path`` (default: a work folder)."""
        self.spark, self.root, self.cfg = spark, root, cfg
        self.persist_shots, self.shots_path, self.extra = persist_shots, shots_path, extra
        self._tables = dict(tables or {})
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        return read_table(self.spark, self.root, name)

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def season_store(self):
        if "season_store" in self._tables:
            return self._tables["season_store"]
        return self._get("season_store", lambda: store.season_store(self.table("pbp_events")))

    @property
    def lineup_store(self):
        if "lineup_store" in self._tables:
            return self._tables["lineup_store"]
        return self._get("lineup_store", lambda: store.lineup_store(self.table("lineups")))

    def reports(self) -> dict[str, DataFrame]:
        """The five report tables of a run, by report name."""
        cfg = self.cfg
        bio = self.table("skater_bio")
        return {
            "season_report": season.season_report(
                self.season_profile, self.season_on_ice, self.individual_xg, self.on_ice_xg, bio, cfg
            ),
            "recent_report": recent.recent_report(self.recent_profile, self.recent_on_ice, self.recent_skater_xg, bio, cfg),
            "skater_directory": directory.skater_directory(
                self.season_profile, self.recent_profile, bio, cfg.name_overrides
            ),
            "team_report": teams.team_report(self.team_season, self.team_recent, cfg),
            "five_on_five_share": recent.five_on_five_share(
                self.recent_shot_facts, self.recent_games, self.recent_profile, bio, cfg.name_overrides
            ),
        }

    @property
    def scored(self):
        def build():
            if "season_store" in self._tables:
                return shots.attach_scores(self.season_store, self.table("shot_scores"), *self.extra)
            return shots.score_deliveries(self.table("pbp_events"), self.table("shot_scores"), *self.extra)

        return self._get("scored", build)

    @property
    def shot_facts(self):
        def build():
            kept = "lineup_store" in self._tables
            lineups = self.lineup_store if kept else self.table("lineups")
            df = shots.shot_facts(self.scored, lineups, self.table("shooter_multipliers"), *self.extra, all_deliveries=not kept)
            if self.persist_shots:
                df = materialize(df, self.shots_path or work_dir(self.spark, "shot-facts"))
            return df

        return self._get("shot_facts", build)

    @property
    def season_profile(self):
        return self._get("season_profile", lambda: profiles.individual_profile(self.table("individual_rates"), self.cfg))

    @property
    def recent_profile(self):
        return self._get(
            "recent_profile", lambda: profiles.recent_individual_profile(self.table("individual_rates"), self.cfg)
        )

    @property
    def season_on_ice(self):
        return self._get(
            "season_on_ice",
            lambda: profiles.on_ice_profile(self.table("on_ice_rates"), "season", self.cfg.season_toi_floor),
        )

    @property
    def recent_on_ice(self):
        return self._get(
            "recent_on_ice",
            lambda: profiles.on_ice_profile(self.table("on_ice_rates"), "recent", self.cfg.recent_toi_floor),
        )

    @property
    def individual_xg(self):
        return self._get("individual_xg", lambda: attribution.individual_xg(self.shot_facts))

    @property
    def on_ice_xg(self):
        return self._get("on_ice_xg", lambda: attribution.on_ice_xg(self.shot_facts))

    @property
    def skater_game_xg(self):
        return self._get("skater_game_xg", lambda: attribution.skater_game_xg(self.shot_facts))

    @property
    def recent_games(self):
        return self._get(
            "recent_games",
            # a few rows a skater, used by several joins: written once
            lambda: materialize(
                recent.recent_games(self.table("skater_games"), self.recent_profile, self.cfg), work_dir(self.spark, "recent-games")
            ),
        )

    @property
    def recent_shot_facts(self):
        """Shots of the games some skater played recently. Unless the shared
        shot table is written anyway, events and line-ups are cut to those
        games before they are joined."""
        def build():
            if self.persist_shots:
                return recent.shots_in_recent_games(self.shot_facts, self.recent_games)
            events, lineups = (
                recent.shots_in_recent_games(df, self.recent_games) for df in (self.season_store, self.lineup_store)
            )
            scored = shots.attach_scores(events, self.table("shot_scores"))
            return shots.shot_facts(scored, lineups, self.table("shooter_multipliers"))

        return self._get("recent_shot_facts", build)

    @property
    def recent_skater_xg(self):
        def build():
            credits = attribution.skater_game_xg(self.recent_shot_facts)
            return recent.recent_skater_xg(self.recent_games, credits, self.recent_profile)

        return self._get("recent_skater_xg", build)

    @property
    def team_season(self):
        return self._get("team_season", lambda: teams.team_season_xg(teams.game_xg(self.shot_facts)))

    @property
    def team_recent(self):
        return self._get("team_recent", lambda: teams.team_recent_xg(self.shot_facts, self.cfg.recent_games))


# Stores and the scoring round trip


def season_store_table(spark: SparkSession, root: str) -> DataFrame:
    """The play-by-play store, written partitioned by game date and game bucket and read back."""
    from puckline.sources.stores import PBP_STORE, write_store

    path = f"{work_dir(spark, 'stores')}/pbp"
    write_store(Inputs(spark, root).season_store, path, PBP_STORE)
    return PBP_STORE.read(spark, path)


def lineup_store_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).lineup_store


def lineup_duplicates_table(spark: SparkSession, root: str) -> DataFrame:
    return store.lineup_duplicates(Inputs(spark, root).lineup_store)


def event_key_table(spark: SparkSession, root: str) -> DataFrame:
    return shots.event_key(Inputs(spark, root).season_store)


def attach_scores_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).scored


def shot_facts_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root, persist_shots=True).shot_facts


def shots_without_lineup_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return shots.shots_without_lineup(i.scored, i.lineup_store)


def lineup_coverage_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import quality

    i = Inputs(spark, root)
    return quality.lineup_coverage(i.scored, i.lineup_store)


def multiplier_coverage_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import quality

    i = Inputs(spark, root)
    return quality.multiplier_coverage(i.scored, i.table("shooter_multipliers"))


# Attribution


def individual_xg_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).individual_xg


def on_ice_xg_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).on_ice_xg


def skater_game_xg_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).skater_game_xg


# Profiles and season reports


def individual_profile_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).season_profile


def recent_individual_profile_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).recent_profile


def on_ice_profile_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return i.season_on_ice.unionByName(i.recent_on_ice)


def season_xg_leaders_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return season.season_xg_leaders(i.season_profile, i.individual_xg)


def skater_xg_share_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root, persist_shots=True)
    return season.skater_xg_share(i.season_profile, i.individual_xg, i.on_ice_xg)


def season_report_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root, persist_shots=True)
    return season.season_report(
        i.season_profile, i.season_on_ice, i.individual_xg, i.on_ice_xg, i.table("skater_bio"), i.cfg
    )


# Recent form


def recent_games_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).recent_games


def recent_skater_xg_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).recent_skater_xg


def recent_on_ice_ranks_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return recent.recent_on_ice_ranks(i.recent_profile, i.recent_skater_xg)


def recent_report_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return recent.recent_report(i.recent_profile, i.recent_on_ice, i.recent_skater_xg, i.table("skater_bio"), i.cfg)


def five_on_five_share_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return recent.five_on_five_share(
        i.recent_shot_facts, i.recent_games, i.recent_profile, i.table("skater_bio"), i.cfg.name_overrides
    )


def skater_directory_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return directory.skater_directory(i.season_profile, i.recent_profile, i.table("skater_bio"), i.cfg.name_overrides)


# Teams


def game_xg_table(spark: SparkSession, root: str) -> DataFrame:
    return teams.game_xg(Inputs(spark, root).shot_facts)


def team_season_xg_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).team_season


def team_recent_xg_table(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).team_recent


def team_season_xg_zero_table(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_season_xg_zero(Inputs(spark, root).shot_facts)


def team_recent_xg_zero_table(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_recent_xg_zero(Inputs(spark, root).shot_facts, DEFAULT.recent_games)


def team_report_table(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    games = materialize(teams.games_xg(i.shot_facts), work_dir(spark, "games-xg"))
    season_xg = teams.team_season_xg(games.where("home_xg is not null"))
    return teams.team_report(season_xg, teams.team_recent_from_games(games, i.cfg.recent_games), i.cfg)


SEASON_FIRST_DAY = dt.date(2025, 10, 8)


def team_xg_history_table(spark: SparkSession, root: str) -> DataFrame:
    """The team table as of every run date of the season."""
    from puckline.plans import history

    tables = (read_table(spark, root, n) for n in ("pbp_events", "lineups", "shot_scores", "shooter_multipliers", "game_schedule"))
    return history.team_xg_history(*tables, SEASON_FIRST_DAY, work_dir(spark, "team-history"), DEFAULT)


def teammate_impact_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import teammates

    return teammates.teammate_impact(Inputs(spark, root).shot_facts)


def isolated_impact_table(spark: SparkSession, root: str) -> DataFrame:
    """What each skater adds to the five-on-five xG balance, apart from all others on the ice."""
    from puckline.plans import isolated

    return isolated.isolated_impact(Inputs(spark, root).shot_facts, work_dir(spark, "isolated-impact"))


def line_combinations_table(spark: SparkSession, root: str) -> DataFrame:
    """Forward lines and defence pairs at five-on-five."""
    from puckline.plans import combinations

    i = Inputs(spark, root, persist_shots=True)
    return combinations.line_combinations(i.season_store, i.lineup_store, i.shot_facts, i.table("skater_bio"))


def display_names_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import namesakes

    return namesakes.display_names(read_table(spark, root, "skater_bio"))


def week_ahead_table(spark: SparkSession, root: str) -> DataFrame:
    """The xG to expect of each season skater in the coming week."""
    from puckline.plans import outlook

    i = Inputs(spark, root, persist_shots=True)
    leaders = season.season_xg_leaders(i.season_profile, i.individual_xg)
    games = teams.games_xg(i.shot_facts)
    return outlook.week_ahead(i.season_profile, leaders, i.table("skater_bio"), i.table("game_schedule"), games, i.cfg)


# Goals against expected goals, and corrections


def multiplier_fit_table(spark: SparkSession, root: str) -> DataFrame:
    """Shooter multipliers fitted from the stored shots, and written as a table
    that a daily run can read."""
    from puckline.plans import finishing, multipliers

    i, work = Inputs(spark, root), work_dir(spark, "multipliers")
    events = finishing.scored_events(i.season_store, i.table("shot_scores"))
    fitted = materialize(multipliers.fit_multipliers(events, f"{work}/totals"), f"{work}/fitted")
    multipliers.save_multipliers(fitted, work)
    return fitted


def goals_above_expected_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import finishing

    i = Inputs(spark, root)
    return finishing.goals_above_expected(
        finishing.scored_events(i.season_store, i.table("shot_scores")), i.table("shooter_multipliers")
    )


def xg_calibration_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import finishing

    i = Inputs(spark, root)
    events = finishing.scored_events(i.season_store, i.table("shot_scores"))
    return finishing.xg_calibration(events, work_dir(spark, "calibration"))


def delivery_changes_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import corrections

    return corrections.delivery_changes(read_table(spark, root, "pbp_events"))


# Publishing and the daily run


def report_order_table(spark: SparkSession, root: str) -> DataFrame:
    """The place of every row in the published reports."""
    from puckline.plans.report_order import report_order

    i = Inputs(spark, root, persist_shots=True)
    reports = i.reports()
    return report_order(
        i.season_profile, i.recent_profile, season.season_xg_leaders(i.season_profile, i.individual_xg),
        recent.recent_on_ice_ranks(i.recent_profile, i.recent_skater_xg),
        reports["skater_directory"], reports["team_report"], reports["five_on_five_share"], work_dir(spark, "report-order"),
    )


def report_publish_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five report tables under a fresh folder and list the
    destinations with the row counts read back from them."""
    from puckline.sources.publish import PUBLISHED_NAMES, published_manifest, report_publish

    out = work_dir(spark, "reports")
    reports = {PUBLISHED_NAMES[n]: df for n, df in Inputs(spark, root, persist_shots=True).reports().items()}
    report_publish(reports, out)
    return published_manifest(spark, list(reports), out)


def daily_run_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run from the landed responses; returns both published
    skater reports. A source without a usable response stops it before any write."""
    from puckline.plans.daily import daily_run, published_skaters, stop_if_failed
    from puckline.sources.tables import read_tables

    tables = read_tables(spark, root, ("pbp_events", "lineups", "shot_scores", "shooter_multipliers"))
    tables["landed_attempts"] = read_table(spark, root, "run_attempts")
    out = work_dir(spark, "daily-run")
    stop_if_failed(daily_run(spark, tables, out, DEFAULT, from_landed=True))
    return published_skaters(spark, out, DEFAULT)


# Schedule


def season_schedule_table(spark: SparkSession, root: str) -> DataFrame:
    return schedule.season_schedule(read_table(spark, root, "game_schedule"), None, DEFAULT.season)


def schedule_store_table(spark: SparkSession, root: str) -> DataFrame:
    """The season schedule served from a schedule store: the first call
    builds and stores every league's schedule, the second reads the stored
    copy."""
    path = work_dir(spark, "schedule-store")
    games = read_table(spark, root, "game_schedule")
    schedule.schedule_store(spark, games, path, DEFAULT.season)
    return schedule.schedule_store(spark, games, path, DEFAULT.season)


def postponed_games_table(spark: SparkSession, root: str) -> DataFrame:
    return schedule.postponed_games(read_table(spark, root, "game_schedule"))


def refresh_worklist_table(spark: SparkSession, root: str) -> DataFrame:
    return schedule.refresh_worklist(read_table(spark, root, "game_schedule"), DEFAULT.as_of, DEFAULT.refresh_days)


# Landed payloads


def _landed(spark: SparkSession, root: str):
    from puckline.sources import landed

    attempts = read_table(spark, root, "landed_attempts")
    return landed, attempts, landed.payload_gate(attempts)


def payload_gate_table(spark: SparkSession, root: str) -> DataFrame:
    return _landed(spark, root)[2]


def rate_page_scan_table(spark: SparkSession, root: str) -> DataFrame:
    landed, attempts, gate = _landed(spark, root)
    return landed.rate_page_scan(landed.good_bodies(attempts, gate, landed.HTML_STAGES))


def game_log_scan_table(spark: SparkSession, root: str) -> DataFrame:
    landed, attempts, gate = _landed(spark, root)
    return landed.game_log_scan(landed.good_bodies(attempts, gate, ["game_log"]))


def club_schedule_scan_table(spark: SparkSession, root: str) -> DataFrame:
    landed, attempts, gate = _landed(spark, root)
    return landed.club_schedule_scan(landed.good_bodies(attempts, gate, ["club_schedule"]))


def landed_season_schedule_table(spark: SparkSession, root: str) -> DataFrame:
    """The regular-season schedule merged from the landed club schedules."""
    landed, attempts, gate = _landed(spark, root)
    rows = landed.club_schedule_scan(landed.good_bodies(attempts, gate, ["club_schedule"]))
    return schedule.landed_season_schedule(rows, DEFAULT.season)


def skater_summary_scan_table(spark: SparkSession, root: str) -> DataFrame:
    landed, attempts, gate = _landed(spark, root)
    return landed.skater_summary_scan(landed.good_bodies(attempts, gate, ["skater_summary"]))


# Store upkeep


def replace_games_table(spark: SparkSession, root: str) -> DataFrame:
    """One daily refresh on the run date: the store of earlier deliveries is
    written, then the work-list games are replaced by that day's deliveries."""
    from puckline.plans import refresh

    return refresh.replace_games_run(
        spark, work_dir(spark, "stores"), read_table(spark, root, "pbp_events"), read_table(spark, root, "lineups"),
        read_table(spark, root, "game_schedule"), DEFAULT.as_of, DEFAULT.refresh_days,
    )


def full_rebuild_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import refresh

    return refresh.full_rebuild(
        spark, work_dir(spark, "stores"), read_table(spark, root, "pbp_events"), read_table(spark, root, "lineups"),
        read_table(spark, root, "game_schedule"), DEFAULT.as_of,
    )


def season_replay_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import refresh

    return refresh.season_replay(
        spark, work_dir(spark, "stores"), read_table(spark, root, "pbp_events"), read_table(spark, root, "lineups"),
        read_table(spark, root, "game_schedule"), SEASON_FIRST_DAY, DEFAULT.as_of, DEFAULT.refresh_days,
    )


# Streams


def delivery_files(root: str, name: str) -> str:
    """Files a stream watches for one table: the table file and any delivery
    files landing beside it under the same name prefix."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def store_upsert_stream_table(spark: SparkSession, root: str) -> DataFrame:
    """The play-by-play store maintained from the deliveries read as a stream."""
    from puckline.streaming.stores import store_upsert_stream

    return store_upsert_stream(spark, delivery_files(root, "pbp_events"), work_dir(spark, "stream"))


def streaming_game_xg_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-game xG kept current from play-by-play and line-up streams."""
    from puckline.streaming.stores import streaming_game_xg

    base = root.rstrip("/")
    return streaming_game_xg(
        spark, delivery_files(base, "pbp_events"), delivery_files(base, "lineups"),
        read_table(spark, root, "shot_scores"), read_table(spark, root, "shooter_multipliers"),
        work_dir(spark, "stream"),
    )


# Scoring round trip


def feature_transform_table(spark: SparkSession, root: str) -> DataFrame:
    from puckline.plans import scoring

    return scoring.feature_transform(Inputs(spark, root).season_store)


def score_probability_table(spark: SparkSession, root: str) -> DataFrame:
    """Fit the default goal model on the stored shots, store it, load it back
    as a caller would, and score every featured event."""
    from pyspark.ml import PipelineModel

    from puckline.plans import scoring

    features = materialize(
        scoring.feature_transform(Inputs(spark, root).season_store), work_dir(spark, "features")
    )
    path = work_dir(spark, "goal-model")
    scoring.fit_goal_model(features).save(path)
    return scoring.score_probability(features, PipelineModel.load(path))


MODEL_TEST_START = dt.date(2025, 12, 15)


def xg_model_fit_table(spark: SparkSession, root: str) -> DataFrame:
    """Fit the goal model on the earlier games, store it with its feature step,
    load it back and score the shots of all later games."""
    from puckline.plans import scoring

    store = Inputs(spark, root).season_store
    model = scoring.stored_shot_model(store, work_dir(spark, "shot-model"), MODEL_TEST_START)
    return scoring.score_shots(scoring.shot_attempts(store.where(F.col("date") >= F.lit(MODEL_TEST_START))), model)


def model_run_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily run with its own stored goal model; returns what the model's
    values make of every skater in both reports."""
    from puckline.plans import scoring
    from puckline.plans.daily import daily_run, stop_if_failed
    from puckline.plans.model_values import skater_model_values
    from puckline.sources.tables import read_tables

    tables = read_tables(spark, root, ("pbp_events", "lineups", "shooter_multipliers"))
    tables["landed_attempts"] = read_table(spark, root, "run_attempts")
    model = scoring.stored_shot_model(store.season_store(tables["pbp_events"]), work_dir(spark, "shot-model"), MODEL_TEST_START)
    out = work_dir(spark, "model-run")
    log = daily_run(spark, tables, out, DEFAULT, from_landed=True, model=model)
    stop_if_failed(log)
    shot_table = spark.read.parquet(log.where("name = 'shot_facts'").first().detail)
    return skater_model_values(spark, out, shot_table, DEFAULT)
