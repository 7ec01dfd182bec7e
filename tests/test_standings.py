"""Standings from a stream of deliveries against a plain table of the newest rows."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

import pandas as pd
import pytest

from matchday.plans import match_jobs
from matchday.sources.tables import MATCHES, table_path
from matchday.streaming.standings import _replaced, follow_standings, match_stream, standings

COLUMNS = ["id", "match_api_id", "league_id", "season", "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal"]


def plain_standings(rows: list[tuple]) -> set[tuple]:
    newest = {}
    for row in sorted(rows, key=lambda r: r[0]):
        newest[row[1]] = row
    teams = defaultdict(lambda: [0] * 7)
    for _, _, league, season, home, away, home_goal, away_goal in newest.values():
        for team, own, other in ((home, home_goal, away_goal), (away, away_goal, home_goal)):
            totals = teams[league, season, team]
            if own is not None and other is not None:
                won, drawn = own > other, own == other
                for i, v in enumerate((1, won, drawn, not (won or drawn), own, other, 3 * won + drawn)):
                    totals[i] += v
    rank = lambda t: (t[6], t[4] - t[5], t[4])
    return {(*key, 1 + sum(rank(o) > rank(t) for k, o in teams.items() if k[:2] == key[:2]), *t) for key, t in teams.items()}


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_standings_of_all_leagues(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = pd.read_parquet(table_path(folder, "matches"), columns=COLUMNS)[COLUMNS].astype(object)
    expected = plain_standings([tuple(None if pd.isna(v) else v for v in r) for r in rows.itertuples(index=False)])
    found = match_jobs.live_standings(spark, folder)
    assert found.columns == ["league_id", "season", "team", "position", "played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]
    assert {tuple(r) for r in found.collect()} == expected


def test_deliveries_in_any_order_and_after_a_stop(spark):
    # Made-up deliveries: corrections that come before what they correct, move a match to another league, or lose its score.
    draw = random.Random(6)
    rows = [(i, i % 40, draw.choice((1, 2)), "2012/2013", *draw.sample(range(6), 2), draw.choice((None, 0, 1, 2)), draw.choice((None, 0, 1, 3))) for i in range(120)]
    rows += rows[::7]
    draw.shuffle(rows)
    inbox, table = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="standings-")
    for part in range(3):
        for file in range(2):
            own = rows[part * 2 + file :: 6]
            frame = spark.createDataFrame([dict(zip(COLUMNS, r)) for r in own], MATCHES)
            frame.coalesce(1).write.mode("append").parquet(inbox)
        follow_standings(match_stream(spark, inbox, files_at_once=1), table)
        delivered = [r for i in range(2 * part + 2) for r in rows[i::6]]
        assert {tuple(r) for r in standings(spark, table).collect()} == plain_standings(delivered)
    follow_standings(match_stream(spark, inbox), table)
    assert {tuple(r) for r in standings(spark, table).collect()} == plain_standings(rows)


def test_nothing_delivered(spark):
    inbox, table = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="standings-")
    follow_standings(match_stream(spark, inbox), table)
    assert standings(spark, table).count() == 0


class HeldState:
    """What a stream keeps for a group, held in memory."""

    exists = False

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value


def test_one_call_handles_many_matches():
    # Made-up deliveries of 500 matches; the second one corrects every tenth and repeats the others.
    first = pd.DataFrame({"id": range(500), "match_api_id": range(500), "league_id": 1, "season": "2012/2013", "home_team_api_id": 1, "away_team_api_id": 2, "home_team_goal": 1, "away_team_goal": None})
    second = first.assign(id=[i + 1000 if i % 10 == 0 else i for i in range(500)])
    state = HeldState()
    assert pd.concat(_replaced((0,), iter([first]), state)).sign.tolist() == [1] * 500
    changes = pd.concat(_replaced((0,), iter([second]), state))
    assert sorted(zip(changes.sign, changes.id)) == [(-1, i) for i in range(0, 500, 10)] + [(1, i + 1000) for i in range(0, 500, 10)]
    assert list(_replaced((0,), iter([first, second]), state)) == []
