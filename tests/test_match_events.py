"""The event table against a plain document parser, and payloads that are odd or broken."""

from __future__ import annotations

import tempfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pandas as pd
import pytest

from matchday.operators.events import EVENT_COLUMNS, match_events
from matchday.sources.tables import PAYLOAD_COLUMNS, load_tables, table_path


def _whole(text: str | None, bits: int) -> int | None:
    try:
        n = int(text)
    except (TypeError, ValueError):
        return None
    return n if -(1 << bits - 1) <= n < 1 << bits - 1 else None


def plain_events(payload: str | None) -> list[tuple] | None:
    if payload is None or not payload.strip():
        return []
    try:
        root = minidom.parseString(payload.encode()).documentElement
    except ExpatError:
        return None
    out = []
    for event in [n for n in root.childNodes if n.nodeName == "value"]:
        row = []
        for child, kind in EVENT_COLUMNS.values():
            first = next((n for n in event.childNodes if n.nodeName == child), None)
            text = "".join(n.data for n in first.childNodes if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE)).strip() if first else ""
            row.append((text or None) if kind == "string" else _whole(text, 64 if kind == "bigint" else 32))
        out.append(tuple(row))
    return out


def expected_rows(matches: pd.DataFrame) -> tuple[set, set]:
    newest = matches.sort_values("id").drop_duplicates("match_api_id", keep="last")
    events, malformed = set(), set()
    for match, *payloads in newest[["match_api_id", *PAYLOAD_COLUMNS]].itertuples(index=False, name=None):
        for kind, payload in zip(PAYLOAD_COLUMNS, payloads):
            found = plain_events(payload)
            if found is None:
                malformed.add((match, kind, payload))
            events |= {(match, kind, i, *row) for i, row in enumerate(found or [], 1)}
    return events, malformed


def check(matches, plain):
    found = match_events(matches, tempfile.mkdtemp(prefix="events-") + "/out")
    assert found.events.columns == ["match_api_id", "kind", "position", *EVENT_COLUMNS]
    rows = [tuple(r) for r in found.events.collect()]
    events, malformed = expected_rows(plain)
    assert len(rows) == len(events) and set(rows) == events
    assert {tuple(r) for r in found.malformed.collect()} == malformed
    return events, malformed


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_events_match_a_plain_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    events, _ = check(load_tables(spark, folder).matches, pd.read_parquet(table_path(folder, "matches")))
    assert len(events) > 100


def test_odd_and_broken_payloads(spark):
    # Made-up payloads, the last four of them broken.
    payloads = [
        None, "", " \n", "<goal />", "<?xml version='1.0' encoding='latin-1'?><goal/>",
        "<goal><value><id> 7\n</id><elapsed>\n45 </elapsed><elapsed>46</elapsed><subtype> A &amp; <![CDATA[<b>]]> </subtype></value><value/><value/></goal>",
        "<goal><value><coordinates><value>1</value><id>3</id></coordinates><player1>12.5</player1><team>99999999999</team><homepos>99999999999</homepos></value>text<other><value><id>1</id></value></other></goal>",
        "<goal><value><id></id><id>5</id><comment/><awaypos>x</awaypos></value><!-- note --><Value><id>9</id></Value></goal>",
        "<goal><value><id>1</id></value>", "<goal/><goal/>", "<goal><value><id>1</id></value></goal> more", "no markup",
    ]
    rows = [(i, i, *[payloads[(i + k) % len(payloads)] for k in range(8)]) for i in range(len(payloads))]
    # A later version without the payload, and the same version delivered twice.
    rows += [(100, 5, *[None] * 8), rows[7]]
    columns = ["id", "match_api_id", *PAYLOAD_COLUMNS]
    frame = spark.createDataFrame(rows, "id long, match_api_id long, " + ", ".join(f"`{c}` string" for c in PAYLOAD_COLUMNS)).repartition(4)
    events, malformed = check(frame, pd.DataFrame(rows, columns=columns))
    broken_in_5 = sum(p in payloads[-4:] for p in rows[5][2:])
    assert len(malformed) == 4 * 8 - broken_in_5
    assert not any(e[0] == 5 for e in events)


def test_no_matches(spark):
    frame = spark.createDataFrame([], "id long, match_api_id long, " + ", ".join(f"`{c}` string" for c in PAYLOAD_COLUMNS))
    found = match_events(frame, tempfile.mkdtemp(prefix="events-") + "/out")
    assert found.events.count() == found.malformed.count() == 0
