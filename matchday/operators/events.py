"""The XML event payloads of the match table as one typed event table.

Whether a text is well-formed XML to its last character is something Spark's XML functions don't
tell: one stops reading at the end of the first element and another fails the whole job. So payloads
are parsed in Arrow batches where they lie, and only the events, a fraction of the text, are
shuffled when superseded versions of a match are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.sources.tables import PAYLOAD_COLUMNS

# Columns of an event and the child elements they are read from.
EVENT_COLUMNS = {
    "event_id": ("id", "bigint"),
    "elapsed": ("elapsed", "int"),
    "elapsed_plus": ("elapsed_plus", "int"),
    "subtype": ("subtype", "string"),
    "comment": ("comment", "string"),
    "team": ("team", "bigint"),
    "player1": ("player1", "bigint"),
    "homepos": ("homepos", "int"),
    "awaypos": ("awaypos", "int"),
}
_SPACE = " \t\n\r\f\v"
_CHILDREN = [child for child, _ in EVENT_COLUMNS.values()]
_PARSED = f"match_api_id bigint, id bigint, kind string, events array<struct<{', '.join(f'{c}: string' for c in EVENT_COLUMNS)}>>, malformed string"


@dataclass(frozen=True)
class MatchEvents:
    """The ``events`` of all matches, and (match_api_id, kind, payload) of payloads that aren't XML."""

    events: DataFrame
    malformed: DataFrame


def events_of(payload: str | None) -> list[list[str | None]] | None:
    """The texts of each event of a payload, in document order; None if the payload isn't well-formed.

    Events are the ``value`` elements directly under the root. Each text is that of the first direct
    child of its name, without surrounding white space; missing and empty ones are None.
    """
    if payload is None or not payload.strip(_SPACE):
        return []
    try:
        root = ElementTree.fromstring(payload)
    except ElementTree.ParseError:
        return None
    events = []
    for event in root.iterfind("value"):
        children = (event.find(name) for name in _CHILDREN)
        events.append([None if child is None else (child.text or "").strip(_SPACE) or None for child in children])
    return events


def _parsed(batches):
    for b in batches:
        payloads = b.column(3).to_pylist()
        found = [events_of(p) for p in payloads]
        offsets, rows = [0], []
        for events in found:
            rows.extend(events or ())
            offsets.append(len(rows))
        texts = [pa.array([row[i] for row in rows], pa.string()) for i in range(len(_CHILDREN))]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(texts, list(EVENT_COLUMNS)))
        broken = pa.array([p if events is None else None for p, events in zip(payloads, found)], pa.string())
        yield pa.RecordBatch.from_arrays([*b.columns[:3], lists, broken], ["match_api_id", "id", "kind", "events", "malformed"])


def match_events(matches: DataFrame, out: str, kinds: Sequence[str] = PAYLOAD_COLUMNS) -> MatchEvents:
    """Every event of the payload columns ``kinds`` of each match's current version.

    ``position`` numbers a payload's events from 1. Text that is no integer in an integer column is
    null; the event stays, and equal events all stay. Null and empty payloads have no events.
    Malformed payloads are set aside whole; the match's other payloads are still read. The payloads
    are parsed once, into the new folder ``out``, which both results read.
    """
    payloads = matches.select("match_api_id", "id", *kinds).unpivot(["match_api_id", "id"], list(kinds), "kind", "payload")
    newest = Window.partitionBy("match_api_id", "kind").orderBy(F.desc("id"))
    parsed = payloads.mapInArrow(_parsed, _PARSED).withColumn("version", F.row_number().over(newest)).where("version = 1").drop("version", "id")
    parsed.write.mode("errorifexists").parquet(out)
    parsed = matches.sparkSession.read.schema(parsed.schema).parquet(out)
    events = parsed.select("match_api_id", "kind", F.posexplode("events").alias("place", "event"))
    typed = [F.col(f"event.{c}").try_cast(kind).alias(c) for c, (_, kind) in EVENT_COLUMNS.items()]
    return MatchEvents(events.select("match_api_id", "kind", (F.col("place") + 1).alias("position"), *typed),
                       parsed.where("malformed IS NOT NULL").select("match_api_id", "kind", F.col("malformed").alias("payload")))
