"""Landed source responses: gating failed fetches and parsing bodies.

Every fetch attempt lands as one row (stage, source key, attempt number,
body, error). The gate picks, per source, the newest attempt whose body is
complete; the parsers turn those bodies into typed rows on the executors,
one page or response per row, with native Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckline.functions import id_after_marker

HTML_STAGES = ("rates_individual_season", "rates_on_ice_season", "rates_individual_recent", "rates_on_ice_recent")
JSON_STAGES = ("game_log", "club_schedule", "skater_summary")


def is_valid_attempt(stage="stage", body="body", error="error") -> Column:
    """An attempt is usable when it has a body and no error, and the body is
    complete: one JSON object for JSON stages, a document with a closing
    ``</table>`` tag for page stages."""
    b = F.col(body)
    # inside an array and followed by a known element, only a single complete value leaves exactly two elements
    framed = F.from_json(F.concat(F.lit("["), b, F.lit(',"end"]')), "array<string>")
    json_ok = (F.size(framed) == 2) & (F.get(framed, F.lit(1)) == "end") & b.rlike(r"^\s*\{")
    html_ok = F.contains(b, F.lit("</table>"))
    kind_ok = F.when(F.col(stage).isin(*HTML_STAGES), html_ok).when(F.col(stage).isin(*JSON_STAGES), json_ok)
    return F.col(error).isNull() & b.isNotNull() & F.coalesce(kind_ok, F.lit(False))


def payload_gate(attempts: DataFrame) -> DataFrame:
    """One row per source: whether any attempt is usable, the newest usable
    attempt (highest attempt number, then attempt ID), the attempt count and
    the error of the newest attempt that has one. A successful retry after
    failures counts as usable."""
    valid = is_valid_attempt()
    newest_valid = F.max(F.when(valid, F.struct("attempt", "attempt_id")))
    newest_error = F.max(F.when(F.col("error").isNotNull(), F.struct("attempt", "attempt_id", "error")))
    return (
        attempts.groupBy("stage", "source_key")
        .agg(
            F.bool_or(valid).alias("ok"),
            newest_valid.alias("__good"),
            F.count(F.lit(1)).cast("int").alias("n_attempts"),
            newest_error.alias("__err"),
        )
        .select(
            "stage", "source_key", "ok",
            F.col("__good.attempt_id").alias("good_attempt_id"),
            "n_attempts",
            F.col("__err.error").alias("last_error"),
        )
    )


def gate_failures(gate: DataFrame) -> DataFrame:
    """Sources without a usable attempt, naming stage and message."""
    return gate.where(~F.col("ok")).select(
        "stage", "source_key",
        F.concat(
            F.lit("no usable response for "), F.col("stage"), F.lit(": "),
            F.coalesce(F.col("last_error"), F.lit("body incomplete")),
        ).alias("message"),
    )


def good_bodies(attempts: DataFrame, gate: DataFrame, stages) -> DataFrame:
    """The chosen attempt's body for each usable source of ``stages``."""
    chosen = gate.where(F.col("ok") & F.col("stage").isin(*stages)).select(
        F.col("good_attempt_id").alias("attempt_id")
    )
    # One ID per source: broadcast when small, so the bodies are never shuffled.
    picked = attempts.where(F.col("stage").isin(*stages)).join(chosen, "attempt_id", "inner")
    return picked.select("attempt_id", "stage", "source_key", "body")


# JSON responses

GAME_LOG_SCHEMA = (
    "struct<data: array<struct<playerId: bigint, skaterFullName: string, gameId: bigint, "
    "gameDate: string, homeRoad: string>>>"
)
CLUB_SCHEDULE_SCHEMA = (
    "struct<games: array<struct<id: bigint, season: int, gameType: int, gameDate: string, "
    "awayTeam: struct<abbrev: string>, homeTeam: struct<abbrev: string>>>>"
)
SKATER_SUMMARY_SCHEMA = (
    "struct<data: array<struct<playerId: bigint, skaterFullName: string, teamAbbrevs: string, "
    "positionCode: string>>>"
)


def json_records(bodies: DataFrame, schema: str, field: str) -> DataFrame:
    """One row per element of the response's ``field`` array, numbered from 1
    in element order as ``source_row``, with the element as ``r``."""
    parsed = bodies.select("source_key", F.from_json("body", schema).getField(field).alias("__items"))
    return parsed.select(
        "source_key",
        F.posexplode("__items").alias("__pos", "r"),
    ).withColumn("source_row", (F.col("__pos") + 1).cast("bigint"))


def iso_date(c: Column) -> Column:
    return F.try_to_date(c, "yyyy-MM-dd")


def game_log_scan(bodies: DataFrame) -> DataFrame:
    rec = json_records(bodies, GAME_LOG_SCHEMA, "data")
    return rec.select(
        "source_key", "source_row",
        F.col("r.playerId").alias("skater_id"),
        F.col("r.skaterFullName").alias("skater"),
        F.col("r.gameId").alias("game_id"),
        iso_date(F.col("r.gameDate")).alias("date"),
        F.col("r.homeRoad").alias("home_away"),
    )


def club_schedule_scan(bodies: DataFrame) -> DataFrame:
    rec = json_records(bodies, CLUB_SCHEDULE_SCHEMA, "games")
    return rec.select(
        "source_key", "source_row",
        F.col("r.id").alias("game_id"),
        F.col("r.season").alias("season"),
        F.col("r.gameType").alias("game_type"),
        iso_date(F.col("r.gameDate")).alias("date"),
        F.col("r.awayTeam.abbrev").alias("away_team"),
        F.col("r.homeTeam.abbrev").alias("home_team"),
    )


def skater_summary_scan(bodies: DataFrame) -> DataFrame:
    rec = json_records(bodies, SKATER_SUMMARY_SCHEMA, "data")
    return rec.select(
        "source_key", "source_row",
        F.col("r.playerId").alias("skater_id"),
        F.col("r.skaterFullName").alias("skater"),
        F.col("r.teamAbbrevs").alias("teams"),
        F.col("r.positionCode").alias("position"),
    )


# HTML rate pages

RATE_COLUMNS = {
    "player": "string", "team": "string", "position": "string", "gp": "int", "toi": "double",
    "toi_gp": "double", "goals_60": "double", "first_assists_60": "double", "second_assists_60": "double",
    "shots_60": "double", "i_cf_60": "double", "i_scf_60": "double", "ipp": "double", "sh_percent": "double",
    "cf_60": "double", "scf_60": "double", "on_ice_sh_percent": "double",
}

# Player links are the only links longer than this many characters.
PLAYER_LINK_MIN_LENGTH = 86


def unescape_html(c: Column) -> Column:
    """Decode the character entities that appear in page text and links."""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def cell_text(c: Column) -> Column:
    return F.trim(unescape_html(F.regexp_replace(c, r"<[^>]*>", "")))


def snake_header(c: Column) -> Column:
    """Header text to a snake-case column name: ``%`` becomes ``percent``,
    camel case is split (``iCF/60`` to ``i_cf_60``) and other punctuation
    becomes single underscores."""
    h = F.replace(F.trim(c), F.lit("%"), F.lit("_percent"))
    h = F.regexp_replace(h, r"([a-z0-9])([A-Z])", "$1_$2")
    h = F.lower(h)
    h = F.regexp_replace(h, r"[^a-z0-9]+", "_")
    return F.regexp_replace(h, r"^_+|_+$", "")


def without_first(cells: Column) -> Column:
    """Every cell but the first (the page's throwaway first column), however
    many there are."""
    return F.filter(cells, lambda _, i: i > 0)


def rate_pages(bodies: DataFrame) -> DataFrame:
    """Split each page into header names, body rows and player links."""
    table = F.regexp_extract(F.col("body"), r"(?s)<table[^>]*>(.*?)</table>", 1)
    rows = F.regexp_extract_all(table, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1)
    header_row = F.element_at(F.filter(rows, lambda r: r.contains("<th")), 1)
    body_rows = F.filter(rows, lambda r: r.contains("<td"))
    links = F.transform(
        F.regexp_extract_all(F.col("body"), F.lit(r"<a\s[^>]*href=\"([^\"]*)\""), 1), lambda h: unescape_html(h)
    )
    long_links = F.filter(links, lambda h: F.length(h) >= PLAYER_LINK_MIN_LENGTH)
    headers = without_first(F.regexp_extract_all(header_row, F.lit(r"(?s)<th[^>]*>(.*?)</th>"), 1))
    return bodies.select(
        "attempt_id", "stage", "source_key",
        F.transform(headers, lambda h: snake_header(cell_text(h))).alias("names"),
        body_rows.alias("rows"),
        F.size(long_links).alias("n_links"),
    )


def rate_page_failures(pages: DataFrame) -> DataFrame:
    """Pages whose count of player links differs from their row count."""
    return pages.where(F.col("n_links") != F.size("rows")).select(
        "stage", "source_key",
        F.format_string("page has %d player links for %d rows", F.col("n_links"), F.size("rows")).alias("message"),
    )


def rate_page_scan(bodies: DataFrame, with_source: bool = False) -> DataFrame:
    """One typed row per body row of each rate page, in page order.

    The first column is dropped; the skater ID is the seven characters after
    the first ``id=`` of the row's player link; a ``-`` or other non-numeric
    cell is NULL; columns a page lacks are NULL. Pages whose player-link
    count differs from their row count yield no rows. Of equal headers the first
    counts; cells beyond the headers are left out.
    """
    pages = rate_pages(bodies).where(F.col("n_links") == F.size("rows"))
    exploded = pages.select(
        "stage", "source_key", "names", F.posexplode("rows").alias("__pos", "__row")
    )
    cells = without_first(F.regexp_extract_all(F.col("__row"), F.lit(r"(?s)<td[^>]*>(.*?)</td>"), 1))
    row_links = F.filter(
        F.transform(F.regexp_extract_all(F.col("__row"), F.lit(r"<a\s[^>]*href=\"([^\"]*)\""), 1), unescape_html),
        lambda h: F.length(h) >= PLAYER_LINK_MIN_LENGTH,
    )
    typed = exploded.select(
        "stage", "source_key",
        (F.col("__pos") + 1).cast("bigint").alias("source_row"),
        id_after_marker(F.element_at(row_links, 1)).try_cast("bigint").alias("skater_id"),
        "names",
        F.transform(cells, cell_text).alias("__values"),
    )
    out = ["stage"] + (["source_key"] if with_source else []) + ["source_row", "skater_id"]
    cols = []
    for name, dtype in RATE_COLUMNS.items():
        raw = F.get("__values", F.array_position("names", name).cast("int") - 1)
        cols.append((F.nullif(raw, F.lit("-")) if dtype == "string" else raw.try_cast(dtype)).alias(name))
    return typed.select(*out, *cols)


_HTML_LIST = ", ".join(f"'{s}'" for s in HTML_STAGES)
_JSON_LIST = ", ".join(f"'{s}'" for s in JSON_STAGES)

GATE_CTE = f"""
attempts AS (
  SELECT *, (error IS NULL AND body IS NOT NULL AND coalesce(CASE
      WHEN stage IN ({_HTML_LIST}) THEN contains(body, '</table>')
      WHEN stage IN ({_JSON_LIST}) THEN json_valid(body) AND json_type(body) = 'OBJECT'
    END, FALSE)) AS valid
  FROM landed_attempts
),
gate AS (
  SELECT stage, source_key, bool_or(valid) AS ok,
         arg_max(attempt_id, [attempt::BIGINT, attempt_id]) FILTER (WHERE valid) AS good_attempt_id,
         count(*)::INTEGER AS n_attempts,
         arg_max(error, [attempt::BIGINT, attempt_id]) FILTER (WHERE error IS NOT NULL) AS last_error
  FROM attempts GROUP BY stage, source_key
)"""

PAYLOAD_GATE_SQL = f"WITH {GATE_CTE} SELECT * FROM gate"


def _json_scan_sql(stage: str, shape: str, field: str, select: str) -> str:
    return f"""
WITH {GATE_CTE},
parsed AS (
  SELECT l.source_key, from_json(l.body, '{shape}') AS j
  FROM landed_attempts l JOIN gate g ON l.attempt_id = g.good_attempt_id
  WHERE g.stage = '{stage}' AND g.ok
)
SELECT source_key, i::BIGINT AS source_row, {select}
FROM parsed, range(1, len(j.{field}) + 1) AS t(i)
"""


GAME_LOG_SCAN_SQL = _json_scan_sql(
    "game_log",
    '{"data":[{"playerId":"BIGINT","skaterFullName":"VARCHAR","gameId":"BIGINT","gameDate":"VARCHAR","homeRoad":"VARCHAR"}]}',
    "data",
    "j.data[i].playerId AS skater_id, j.data[i].skaterFullName AS skater, j.data[i].gameId AS game_id, "
    "TRY_CAST(j.data[i].gameDate AS DATE) AS date, j.data[i].homeRoad AS home_away",
)
CLUB_SCHEDULE_SCAN_SQL = _json_scan_sql(
    "club_schedule",
    '{"games":[{"id":"BIGINT","season":"INTEGER","gameType":"INTEGER","gameDate":"VARCHAR",'
    '"awayTeam":{"abbrev":"VARCHAR"},"homeTeam":{"abbrev":"VARCHAR"}}]}',
    "games",
    "j.games[i].id AS game_id, j.games[i].season AS season, j.games[i].gameType AS game_type, "
    "TRY_CAST(j.games[i].gameDate AS DATE) AS date, j.games[i].awayTeam.abbrev AS away_team, "
    "j.games[i].homeTeam.abbrev AS home_team",
)
SKATER_SUMMARY_SCAN_SQL = _json_scan_sql(
    "skater_summary",
    '{"data":[{"playerId":"BIGINT","skaterFullName":"VARCHAR","teamAbbrevs":"VARCHAR","positionCode":"VARCHAR"}]}',
    "data",
    "j.data[i].playerId AS skater_id, j.data[i].skaterFullName AS skater, j.data[i].teamAbbrevs AS teams, "
    "j.data[i].positionCode AS position",
)
