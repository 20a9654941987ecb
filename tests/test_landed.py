"""Landed responses: the gate's choice per source, and parsers checked by
round trips and against a plain HTML parser over the landed pages.

Every name, ID, link and response body written in this file is made up for
the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from html.parser import HTMLParser

from pyspark.sql import functions as F

from puckline.plans.profiles import recent_individual_profile
from puckline.sources import landed

ATTEMPTS_DDL = (
    "attempt_id BIGINT, stage STRING, source_key STRING, attempt INT, fetched_at TIMESTAMP_NTZ, "
    "body STRING, error STRING"
)
T0 = dt.datetime(2026, 1, 15, 6)

HEADERS = ["Player", "Team", "Position", "GP", "TOI", "TOI/GP", "Goals/60", "IPP", "SH%"]
NAMES = ["player", "team", "position", "gp", "toi", "toi_gp", "goals_60", "ipp", "sh_percent"]


def player_link(skater_id: str) -> str:
    # A made-up statistics-site link: longer than 85 characters, with the ID after "id=".
    return (f"playerreport.php?playerid={skater_id}&fromseason=20252026&thruseason=20252026"
            f"&stype=2&sit=all&rate=y&v=g&lines=single")


def render_page(rows, extra_link: bool = False) -> str:
    head = "".join(f"<th>{h}</th>" for h in ["", *HEADERS])
    body = ""
    for i, r in enumerate(rows, 1):
        cells = [f'<a href="{player_link(r["id"])}">{r["player"]}</a>', *[str(r[n]) for n in NAMES[1:]]]
        body += f"<tr><td>{i}</td>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    nav = f'<a href="{player_link("9999999")}">x</a>' if extra_link else '<a href="/index.php">Home</a>'
    return (f"<html><body><div>{nav}</div><table id='players'><thead><tr>{head}</tr></thead>"
            f"<tbody>{body}</tbody></table></body></html>")


def attempts(spark, rows):
    return spark.createDataFrame(rows, ATTEMPTS_DDL)


def test_gate_accepts_a_successful_retry_and_rejects_cut_bodies(spark):
    rows = [
        (1, "game_log", "k1", 1, T0, None, "HTTP 503"),
        (2, "game_log", "k1", 2, T0, '{"data": []}', None),
        (3, "game_log", "k2", 1, T0, '{"data": [', None),  # cut off, no error
        (4, "game_log", "k2", 2, T0, None, "HTTP 429"),
        (5, "rates_on_ice_season", "k3", 1, T0, "<table><tr></tr>", None),  # no closing tag
        (6, "rates_on_ice_season", "k3", 2, T0, "<table><tr></tr></table>", None),
        (7, "rates_on_ice_season", "k3", 3, T0, "<table></table>", None),
        (8, "game_log", "k4", 1, T0, "[1, 2]", None),  # valid JSON, but not an object
    ]
    gate = {(r.stage, r.source_key): r for r in landed.payload_gate(attempts(spark, rows)).collect()}
    assert gate[("game_log", "k1")].ok and gate[("game_log", "k1")].good_attempt_id == 2
    assert gate[("game_log", "k1")].last_error == "HTTP 503"
    assert not gate[("game_log", "k2")].ok and gate[("game_log", "k2")].good_attempt_id is None
    assert gate[("game_log", "k2")].last_error == "HTTP 429" and gate[("game_log", "k2")].n_attempts == 2
    assert gate[("rates_on_ice_season", "k3")].good_attempt_id == 7
    assert not gate[("game_log", "k4")].ok
    failures = landed.gate_failures(landed.payload_gate(attempts(spark, rows))).collect()
    assert {(f.stage, f.source_key) for f in failures} == {("game_log", "k2"), ("game_log", "k4")}


def test_rate_page_round_trip(spark):
    rows = [
        {"id": "8000001", "player": "Émile Côté", "team": "AAA", "position": "C", "gp": 12, "toi": 201.5,
         "toi_gp": 16.79, "goals_60": 1.25, "ipp": "-", "sh_percent": 8.5},
        {"id": "8000002", "player": "Bo &amp; Co", "team": "BBB", "position": "D", "gp": "x", "toi": 99.0,
         "toi_gp": 9.0, "goals_60": 0.0, "ipp": 50.0, "sh_percent": "-"},
    ]
    page = render_page(rows)
    body = attempts(spark, [(1, "rates_individual_season", "k", 1, T0, page, None)]).select(
        "attempt_id", "stage", "source_key", "body")
    got = landed.rate_page_scan(body).orderBy("source_row").collect()
    assert [r.source_row for r in got] == [1, 2]
    assert [r.skater_id for r in got] == [8000001, 8000002]
    assert got[0].player == "Émile Côté" and got[1].player == "Bo & Co"
    assert got[0].gp == 12 and got[1].gp is None  # a non-numeric cell is NULL
    assert got[0].ipp is None and got[0].sh_percent == 8.5 and got[1].sh_percent is None
    assert got[0].cf_60 is None  # a column this page kind lacks


def test_a_dash_is_no_position_and_has_ranks_of_its_own(spark):
    # made-up skaters, the second without a position
    rows = [{"id": f"800000{n}", "player": f"P{n}", "team": "AAA" if n != 3 else "-", "position": position, "gp": 5, "toi": 60.0,
             "toi_gp": 12.0, "goals_60": 1.0, "ipp": 1.0, "sh_percent": 1.0} for n, position in enumerate(["C", "-", "L"], 1)]
    body = attempts(spark, [(1, "rates_individual_recent", "k", 1, T0, render_page(rows), None)]).select("attempt_id", "stage", "source_key", "body")
    page = landed.rate_page_scan(body)
    assert [(r.position, r.team) for r in page.orderBy("source_row").collect()] == [("C", "AAA"), (None, "AAA"), ("L", None)]
    profile = recent_individual_profile(page.withColumns({"span": F.lit("recent"), "league": F.lit("XHL")}))
    got = {r.skater_id % 10: (r.position, r.i_shots_60_rank) for r in profile.collect()}
    assert got == {1: ("F", 1), 2: (None, 1), 3: ("F", 2)}


def test_rate_page_with_mismatched_links_yields_no_rows_and_a_failure(spark):
    rows = [{"id": "8000001", "player": "A", "team": "AAA", "position": "C", "gp": 1, "toi": 1.0,
             "toi_gp": 1.0, "goals_60": 1.0, "ipp": 1.0, "sh_percent": 1.0}]
    body = attempts(spark, [(1, "rates_individual_season", "k", 1, T0, render_page(rows, extra_link=True), None)])
    body = body.select("attempt_id", "stage", "source_key", "body")
    assert landed.rate_page_scan(body).count() == 0
    assert landed.rate_page_failures(landed.rate_pages(body)).count() == 1


class _Table(HTMLParser):
    """Collects header cells, body rows (cell texts) and long links of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.header, self.rows, self.links = [], [], []
        self._cell, self._row, self._in_th = None, None, False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = dict(attrs).get("href") or ""
            if len(href) > 85:
                self.links.append(href)
                if self._row is not None:
                    self._row_links.append(href)
        elif tag == "tr":
            self._row, self._row_links = [], []
        elif tag in ("td", "th"):
            self._cell, self._in_th = "", tag == "th"

    def handle_data(self, data):
        if self._cell is not None:
            self._cell += data

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._cell is not None:
            (self.header if self._in_th else self._row).append(self._cell.strip())
            self._cell = None
        elif tag == "tr" and self._row is not None:
            if self._row:
                self.rows.append((self._row, self._row_links))
            self._row = None


def test_rate_pages_match_a_plain_parser(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    att = spark.read.parquet(f"{folder}/landed_attempts.parquet")
    gate = landed.payload_gate(att)
    bodies = landed.good_bodies(att, gate, landed.HTML_STAGES)
    got = {(r.stage, r.source_row): r for r in landed.rate_page_scan(bodies).collect()}
    expected = {}
    for page in bodies.collect():
        p = _Table()
        p.feed(page.body)
        if len(p.links) != len(p.rows):
            continue
        names = [n for n in (landed_header(h) for h in p.header[1:])]
        for i, (cells, links) in enumerate(p.rows, 1):
            values = dict(zip(names, cells[1:]))
            link = links[0]
            expected[(page.stage, i)] = (int(link[link.index("id=") + 3:][:7]), values)
    assert set(got) == set(expected) and expected
    for k, (skater_id, values) in expected.items():
        row = got[k]
        assert row.skater_id == skater_id
        for name, text in values.items():
            value = getattr(row, name)
            if landed.RATE_COLUMNS[name] == "string":
                assert value == text
            else:
                try:
                    assert value == float(text)
                except ValueError:
                    assert value is None


def landed_header(text: str) -> str:
    import re

    h = text.strip().replace("%", "_percent")
    h = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", h).lower()
    return re.sub(r"[^a-z0-9]+", "_", h).strip("_")


def test_json_scans_round_trip(spark):
    games = [
        {"playerId": 8000001, "skaterFullName": "Jörg Ähm", "gameId": 2025020001, "gameDate": "2026-01-02",
         "homeRoad": "H"},
        {"playerId": 8000001, "skaterFullName": "Jörg Ähm", "gameId": 2025020001, "gameDate": "2026-01-02",
         "homeRoad": "H"},
        {"playerId": 8000002, "gameId": 2025020002, "gameDate": "not a date", "homeRoad": "R"},
    ]
    sched = [{"id": 7, "season": 20252026, "gameType": 1, "gameDate": "2025-09-30",
              "awayTeam": {"abbrev": "AAA"}, "homeTeam": {"abbrev": "BBB"}},
             {"id": 8, "season": 20252026, "gameType": 2, "gameDate": "2025-10-07", "awayTeam": {}}]
    body = attempts(spark, [
        (1, "game_log", "g", 1, T0, json.dumps({"data": games}), None),
        (2, "club_schedule", "c", 1, T0, json.dumps({"games": sched}), None),
    ]).select("attempt_id", "stage", "source_key", "body")
    log = landed.game_log_scan(body.where("stage = 'game_log'")).orderBy("source_row").collect()
    assert [tuple(r) for r in log] == [
        ("g", 1, 8000001, "Jörg Ähm", 2025020001, dt.date(2026, 1, 2), "H"),
        ("g", 2, 8000001, "Jörg Ähm", 2025020001, dt.date(2026, 1, 2), "H"),
        ("g", 3, 8000002, None, 2025020002, None, "R"),
    ]
    cs = landed.club_schedule_scan(body.where("stage = 'club_schedule'")).orderBy("source_row").collect()
    assert [tuple(r) for r in cs] == [
        ("c", 1, 7, 20252026, 1, dt.date(2025, 9, 30), "AAA", "BBB"),
        ("c", 2, 8, 20252026, 2, dt.date(2025, 10, 7), None, None),
    ]


def test_only_one_complete_json_object_is_usable(spark):
    # made-up bodies, some of them damaged on purpose
    bodies = {
        '{"data": []}': True, ' {"a": 1, "a": 2} ': True, '{"data": []} oops': False, '{"a": 1}{"b": 2}': False,
        '{"a": 1}, {"b": 2}': False, '{"data": [1, 2': False, '"{}"': False, "[1]": False, "": False,
    }
    rows = [(i, "game_log", str(i), 1, body, None) for i, body in enumerate(bodies)]
    attempts = spark.createDataFrame(rows, "attempt_id long, stage string, source_key string, attempt int, body string, error string")
    got = {r.body: r.ok for r in attempts.select("body", landed.is_valid_attempt().alias("ok")).collect()}
    assert got == bodies
