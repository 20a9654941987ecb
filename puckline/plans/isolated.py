"""What each skater adds to the side's xG balance, apart from everyone else on the ice."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.operators import AWAY_SLOTS, HOME_SLOTS, exact_sum
from puckline.plans.recent import is_five_on_five
from puckline.plans.teammates import present_skaters
from puckline.sources.tables import materialize

PENALTY = 100.0
"""Weight of the squared skater values: holds back those seen in few shots."""
CLOSE = 1e-6
"""Length of the residual at which the values are taken. Their error is then about this over the penalty."""
BLOCK = 1000
"""About the most unknowns whose equations one task solves together."""

STATE = ["node", "block", "shots", "value", "left", "eased", "way", "outside"]
STATE_DDL = "node BIGINT, block BIGINT, shots BIGINT, " + ", ".join(f"{c} DOUBLE" for c in [*STATE[3:], "push", "pull"])


def equations(shots: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The normal equations of the fit, as one row for each unknown and one for each two that meet.

    Unknowns are skaters, by their id, and the home edge of each league, by a
    number below 0. Both tables grow with the rosters, not with the shots. The
    unknowns of a league form a ``block``, or several in a large league; a
    skater belongs to the league of most of the skater's shots.
    """
    edge = F.lit(-1) - F.xxhash64("league").bitwiseAND(F.lit(2**62 - 1))
    home, away = present_skaters(HOME_SLOTS), present_skaters(AWAY_SLOTS)
    term = lambda node, sign: F.struct(node.alias("node"), sign.cast("int").alias("sign"))
    # someone listed on both sides is present but tips the balance to neither
    skaters = F.transform(F.array_union("home", "away"), lambda s: term(
        s, F.array_contains("home", s).cast("int") - F.array_contains("away", s).cast("int")
    ))
    balance = F.when(F.col("event_team_home") == 0, -F.col("xg_adj")).otherwise(F.col("xg_adj"))
    sets = (
        shots.where(is_five_on_five() & F.col("event_team_home").isNotNull())
        .select(edge.alias("edge"), home.alias("home"), away.alias("away"), balance.alias("balance"))
        .groupBy("edge", "home", "away").agg(F.count(F.lit(1)).alias("n"), exact_sum("balance").alias("balance"))
        .select("edge", "n", "balance", F.sort_array(F.concat(skaters, F.array(term(F.col("edge"), F.lit(1))))).alias("terms"))
    )
    sets = materialize(sets, f"{folder}/sets")
    by_league = sets.select("edge", "n", "balance", F.inline("terms")).groupBy("node", "edge").agg(
        F.sum("n").alias("shots"), exact_sum(F.col("sign") * F.col("balance")).alias("target")
    )
    unknowns = materialize(by_league.groupBy("node").agg(
        F.max_by("edge", F.struct("shots", "edge")).alias("edge"), F.sum("shots").alias("shots"), F.sum("target").alias("target")
    ), f"{folder}/unknowns")
    parts = unknowns.groupBy("edge").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    block = F.xxhash64("edge", F.pmod(F.hash("node"), F.col("parts"))).alias("block")
    unknowns = unknowns.join(parts, "edge").select("node", block, "shots", "target")

    # each two terms are counted once, the lower node first, and then turned round
    met = sets.select("n", "terms", F.posexplode("terms").alias("at", "term")).select(
        "n", "term.*", F.explode(F.slice("terms", F.col("at") + 1, F.size("terms"))).alias("other")
    )
    half = met.groupBy("node", F.col("other.node").alias("other")).agg(
        F.sum(F.col("n") * F.col("sign") * F.col("other.sign")).alias("weight")
    )
    half = materialize(half.where("weight <> 0"), f"{folder}/half")
    turned = half.where("node <> other").select(F.col("other").alias("node"), F.col("node").alias("other"), "weight")
    of = lambda name: unknowns.select(F.col("node").alias(name), F.col("block").alias(f"{name}_block"))
    matrix = half.unionByName(turned).join(of("node"), "node").join(of("other"), "other")
    return unknowns, materialize(matrix, f"{folder}/matrix")


def within_block(rows: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
    """Complete ``push``, the equations applied to ``way``, from what comes from
    ``outside`` the block, and solve the block's own equations for it: ``pull``."""
    rows = rows.sort_values("node")
    nodes, way, outside = (rows[c].to_numpy() for c in ("node", "way", "outside"))
    own = np.diag(np.where(nodes > 0, PENALTY, 0.0))
    own[np.searchsorted(nodes, weights["node"]), np.searchsorted(nodes, weights["other"])] += weights["weight"]
    return rows.assign(push=own @ way + outside, pull=way + np.linalg.solve(own, outside))


def isolated_impact(shots: DataFrame, folder: str) -> DataFrame:
    """Each skater's own share in the five-on-five xG balance, per 100 shots.

    A ridge regression explains the balance of every shot (its adjusted xG,
    negative for the away side) by the home edge of its league, the home
    skaters' values and, taken off, the away skaters'. It is solved by
    conjugate gradients on tables, and each step solves the equations inside
    every block exactly. So the number of steps depends on how closely the
    blocks are linked, by skaters who changed leagues, and leagues without
    common skaters take one. Each step is written to ``folder``, and only five
    sums reach the driver: neither shots nor skaters have to fit in one task.
    """
    unknowns, matrix = equations(shots, folder)
    inside = matrix.where("node_block = other_block").select(F.col("node_block").alias("block"), "node", "other", "weight")
    between = matrix.where("node_block <> other_block")

    def applied(state: DataFrame, name: str) -> DataFrame:
        blocks = state.select(*STATE).groupBy("block").cogroup(inside.groupBy("block"))
        return materialize(blocks.applyInPandas(within_block, STATE_DDL), f"{folder}/{name}")

    zero = F.lit(0.0)
    state = unknowns.select("node", "block", "shots", zero.alias("value"), F.col("target").alias("left"), zero.alias("eased"), zero.alias("way"), F.col("target").alias("outside"))
    state = applied(state, "start").withColumns({"eased": F.col("pull"), "way": F.col("pull")}).drop("outside", "push", "pull")
    step = 0
    while True:
        product = between.join(state.select(F.col("node").alias("other"), "way"), "other").groupBy("node").agg(F.sum(F.col("weight") * F.col("way")).alias("outside"))
        state = applied(state.join(product, "node", "left").fillna(0.0, ["outside"]), f"step-{step}")
        total = lambda a, b: F.sum(F.col(a) * F.col(b))
        rest, along, now, mixed, pushed = state.agg(
            total("left", "left"), total("way", "push"), total("left", "eased"), total("eased", "push"), total("push", "pull")
        ).first()
        if not rest or rest <= CLOSE**2:
            return state.where("node > 0").select(F.col("node").alias("skater_id"), "shots", (100 * F.col("value")).alias("impact_100"))
        size = now / along
        turn = max(now - 2 * size * mixed + size * size * pushed, 0.0) / now
        eased = F.col("eased") - size * F.col("pull")
        state = state.select(
            "node", "block", "shots", (F.col("value") + size * F.col("way")).alias("value"),
            (F.col("left") - size * F.col("push")).alias("left"), eased.alias("eased"), (eased + turn * F.col("way")).alias("way"),
        )
        step += 1
