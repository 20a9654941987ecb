"""Scalar column expressions shared by the profiles and reports.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from puckline.config import TOI_FLOOR_FINAL, TOI_FLOOR_STEPS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def toi_floor(date_col, steps=TOI_FLOOR_STEPS, final=TOI_FLOOR_FINAL) -> Column:
    """Season ice-time floor for a date column, as a chained CASE."""
    d = _col(date_col)
    expr = None
    for cutoff, minutes in steps:
        cond = d < F.lit(dt.date.fromisoformat(cutoff))
        expr = F.when(cond, F.lit(minutes)) if expr is None else expr.when(cond, F.lit(minutes))
    return expr.otherwise(F.lit(final))


def position_group(pos) -> Column:
    """``D`` stays ``D``; any other known position is a forward ``F``; NULL stays NULL."""
    p = _col(pos)
    return F.when(p == "D", F.lit("D")).when(p.isNotNull(), F.lit("F"))


def count_from_rate(toi, *rates) -> Column:
    """Recover a count from per-60 rates: each rate is scaled by ``toi / 60``,
    the scaled parts are added, and the total is rounded half to even once."""
    minutes = _col(toi) / F.lit(60)
    total = None
    for r in rates:
        part = _col(r) * minutes
        total = part if total is None else total + part
    return F.bround(total, 0).cast("bigint")


def season_pace(count, gp, games: int = 82) -> Column:
    """``(count / gp) * games`` rounded half to even; NULL when ``gp`` is 0."""
    return F.bround(F.try_divide(_col(count), _col(gp)) * F.lit(games), 0).cast("bigint")


def per_sixty(value, toi) -> Column:
    """``value / (toi / 60)``; NULL when ``toi`` is 0 or either side is NULL."""
    return F.try_divide(_col(value), _col(toi) / F.lit(60))


def share(part, whole) -> Column:
    """``part / whole``; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part), _col(whole))


def id_after_marker(s, marker: str = "id=", width: int = 7) -> Column:
    """The ``width`` characters after the first ``marker``; NULL without a marker."""
    c = _col(s)
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substring(c, pos + F.lit(len(marker)), F.lit(width)))


def latest_team(teams) -> Column:
    """The last three characters of a comma-separated club list: the current club."""
    return F.substring(_col(teams), -3, 3)


def url_template(prefix: str, code, suffix: str) -> Column:
    return F.concat(F.lit(prefix), _col(code), F.lit(suffix))


def date_offset(as_of: dt.date, days: int) -> Column:
    return F.date_sub(F.lit(as_of), days)
