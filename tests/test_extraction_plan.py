"""Extraction reads every XML payload once, before the joins that need its numbers several times."""

from __future__ import annotations

import tempfile

from matchday.plans.extract import match_details
from matchday.sources.tables import SCHEMAS, load_tables, table_path


def test_payloads_are_read_before_the_joins(spark):
    # Two made-up matches of the same teams; the later one takes shots and possession from the earlier one.
    match = {"country_id": 1, "league_id": 1729, "season": "2010/2011", "home_team_api_id": 5, "away_team_api_id": 6, "home_team_goal": 1, "away_team_goal": 0, "home_player_1": 9,
             "shoton": "<s><value><team>5</team></value><value><team>5</team></value><value><team>6</team></value></s>",
             "possession": "<p><value><homepos>50</homepos><awaypos>50</awaypos></value><value><homepos>56</homepos><awaypos>44</awaypos></value></p>"}
    rows = {
        "matches": [match | {"id": i, "match_api_id": 100 + i, "stage": i, "date": f"2010-08-0{i} 00:00:00"} for i in (1, 2)],
        "leagues": [{"id": 1729, "country_id": 1, "name": "league"}],
        "teams": [{"id": t, "team_api_id": t, "team_long_name": f"team {t}"} for t in (5, 6)],
        "players": [{"id": 9, "player_api_id": 9}],
    }
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, own in rows.items():
        spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in own], SCHEMAS[name]).write.parquet(table_path(folder, name))
    details = match_details(load_tables(spark, folder))
    assert "xpath" not in details._jdf.queryExecution().optimizedPlan().toString().lower()
    found = [(r.match_api_id, r.home_player_1, r.home_shoton, r.away_shoton, r.home_possession, r.away_possession) for r in details.orderBy("match_api_id").collect()]
    assert found == [(101, 9, 0, 0, 0, 0), (102, 9, 2, 1, 56, 44)]
