"""Random small tables: the report equals a brute-force reading of its
rules, and repeating or reordering input rows changes nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from boxline.operators import report as r, tracking as t
from tests import golden

names = st.sampled_from(["Ann", "ann", "Bo", "Bo ", None, ""])
measure = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
line_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from([1, 2, 3]), names,
                               st.sampled_from(["Ash", None]), measure, measure, measure, measure),
                     min_size=0, max_size=14)
game_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from([1, 2, 3]), st.sampled_from([1, 2, 3]),
                               measure, measure), min_size=0, max_size=6)


def brute_force(games, lines, tracked_ids, names_by_id):
    """The report rules, row by row in plain Python."""
    sides = {}
    for gid, home, visitor, hs, vs in games:
        for team, score in ((home, hs), (visitor, vs)):
            if team in tracked_ids:
                key = (gid, team)
                prev = sides.get(key, None)
                sides[key] = score if prev is None else (prev if score is None else max(prev, score))
                sides.setdefault(key, None)
    kept = {}
    order = lambda v: tuple((x is not None, x or 0) for x in v)
    for gid, tid, first, last, *m in lines:
        if tid not in tracked_ids:
            continue
        name = " ".join(p for p in (first, last) if p is not None)
        key = (gid, tid, name)
        if key not in kept or order(m) > order(kept[key]):
            kept[key] = tuple(m)
    out = set()
    for (gid, tid), pts in sides.items():
        group = [(n, v) for (g, tt, n), v in kept.items() if (g, tt) == (gid, tid)]
        if not group:
            continue
        totals, leaders = [], []
        for i in range(4):
            vals = [(n, v[i]) for n, v in group if v[i] is not None]
            totals.append(sum(v for _, v in vals) if vals else None)
            if vals:
                top = max(v for _, v in vals)
                leaders.append(min(n for n, v in vals if v == top))
            else:
                leaders.append(None)
        out.add((gid, tid, names_by_id[tid], pts, *totals, *leaders))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(games=game_rows, lines=line_rows)
def test_report_matches_brute_force_and_ignores_copies(spark, games, lines):
    g = golden.games(spark, [golden.game(gid, h, v, hs, vs) for gid, h, v, hs, vs in games
                             if h != v]) if games else spark.createDataFrame([], golden.GAMES_SCHEMA)
    s = (golden.stat_lines(spark, [golden.line(gid, tid, f, l, *m) for gid, tid, f, l, *m in lines])
         if lines else spark.createDataFrame([], golden.STATS_SCHEMA))
    tr = t.tracked(golden.teams(spark), golden.watchlist(spark))
    got = {tuple(x) for x in r.team_game_report(g, s, tr).collect()}
    names_by_id = {1: "Alder Owls", 2: "Birch Foxes"}
    kept_games = [x for x in games if x[1] != x[2]]
    assert got == brute_force(kept_games, lines, {1, 2}, names_by_id)
    doubled = r.team_game_report(g.unionByName(g).repartition(3), s.unionByName(s).repartition(5), tr)
    assert {tuple(x) for x in doubled.collect()} == got
