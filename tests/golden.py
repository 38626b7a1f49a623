"""Small hand-made tables in the stored shapes (made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

TEAM_T = ("struct<id bigint, abbreviation string, city string, conference string, "
          "division string, full_name string, name string>")
TEAMS_SCHEMA = ("id bigint, abbreviation string, city string, conference string, "
                "division string, full_name string, name string")
WATCH_SCHEMA = "entry_id bigint, full_name string, season int, position int, added_at timestamp"
GAMES_SCHEMA = (f"id bigint, date string, datetime timestamp, season int, status string, "
                f"period int, time string, postseason boolean, home_team {TEAM_T}, "
                f"visitor_team {TEAM_T}, home_team_score bigint, visitor_team_score bigint, "
                f"landed_at timestamp, source_file string")
STATS_SCHEMA = ("id bigint, min string, pts bigint, reb bigint, ast bigint, blk bigint, "
                "player struct<id bigint, first_name string, last_name string, position string>, "
                "team struct<id bigint, abbreviation string, full_name string, name string>, "
                "game struct<id bigint, date string, season int, home_team_id bigint, visitor_team_id bigint>, "
                "landed_at timestamp, source_file string")

T0 = datetime(2023, 1, 1, tzinfo=timezone.utc)

NAMES = {1: ("Alder", "Owls", "East"), 2: ("Birch", "Foxes", "East"), 3: ("Cedar", "Elks", "West")}


def team(i):
    city, name, conf = NAMES[i]
    return (i, city[:3].upper(), city, conf, "D", f"{city} {name}", name)


def teams(spark: SparkSession):
    return spark.createDataFrame([team(i) for i in NAMES], TEAMS_SCHEMA)


def watchlist(spark: SparkSession, names=("Alder Owls", "Birch Foxes")):
    return spark.createDataFrame(
        [(900 + i, n, 2022, i + 1, T0) for i, n in enumerate(names)], WATCH_SCHEMA)


def game(gid, home, visitor, hs, vs, landed=T0, source="f1", status="Final", season=2022):
    return (gid, "2023-01-01", T0, season, status, 4, "Final", False, team(home), team(visitor),
            hs, vs, landed, source)


def games(spark: SparkSession, rows=None):
    rows = rows or [
        game(101, 1, 3, 30, 20),
        game(102, 3, 1, 25, 18),
        game(103, 1, 2, 22, 27),
        game(103, 1, 2, 22, 27, source="f2"),   # listed twice
        game(104, 2, 3, 0, 0),                  # no stat lines
        game(105, 2, 3, 10, 12),                # only null measures
    ]
    return spark.createDataFrame(rows, GAMES_SCHEMA)


_sid = iter(range(1, 10_000))


def line(gid, tid, first, last, pts, reb, ast, blk, pid=None, landed=T0, source="s1", sid=None):
    return (sid if sid is not None else next(_sid), "10:00", pts, reb, ast, blk,
            (pid, first, last, "F"), (tid, "X", f"{NAMES[tid][0]} {NAMES[tid][1]}", NAMES[tid][1]),
            (gid, "2023-01-01", 2022, None, None), landed, source)


def stat_lines(spark: SparkSession, rows=None):
    rows = rows or [
        line(101, 1, "Ann", "Ash", 15, 5, 2, 0),
        line(101, 1, "Bo", "Beck", 15, 7, None, 0),
        line(101, 1, "Bo", "Beck", 15, 7, None, 0),
        line(101, 3, "Eli", "Ek", 20, 4, 4, 1),
        line(102, 1, "Ann", "Ash", 10, 3, 6, 1),
        line(102, 1, None, "Cruz", 8, 9, 1, 2),
        line(103, 1, "Ann", "Ash", 12, 4, 3, 1),
        line(103, 1, "Ann", "Ash", 10, 2, 1, 0),
        line(103, 2, "Di", "Dunn", 27, 6, 5, 3),
        line(105, 2, "Di", "Dunn", None, None, None, None),
        line(199, 1, "Ann", "Ash", 9, 1, 1, 1),
    ]
    return spark.createDataFrame(rows, STATS_SCHEMA)


EXPECTED_REPORT = [
    (101, 1, "Alder Owls", 30, 30, 12, 2, 0, "Ann Ash", "Bo Beck", "Ann Ash", "Ann Ash"),
    (102, 1, "Alder Owls", 18, 18, 12, 7, 3, "Ann Ash", "Cruz", "Ann Ash", "Cruz"),
    (103, 1, "Alder Owls", 22, 12, 4, 3, 1, "Ann Ash", "Ann Ash", "Ann Ash", "Ann Ash"),
    (103, 2, "Birch Foxes", 27, 27, 6, 5, 3, "Di Dunn", "Di Dunn", "Di Dunn", "Di Dunn"),
    (105, 2, "Birch Foxes", 10, None, None, None, None, None, None, None, None),
]
