"""Expressions over the XML event payloads of the match table.

Payloads are a root element holding repeated ``<value>`` events. ``xpath``
fails a whole job on malformed text, so every read is guarded by a streaming
well-formedness check (``from_xml`` in permissive mode), and malformed,
empty or null payloads count as having no events.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT = "_corrupt_record"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def well_formed(payload: str | Column) -> Column:
    """True when the payload parses as XML; null payloads give null."""
    p = _col(payload)
    parsed = F.from_xml(p, f"struct<{_CORRUPT}: string>",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    return p.isNotNull() & parsed[_CORRUPT].isNull()


def element_texts(payload: str | Column, tag: str) -> Column:
    """Text of every ``tag`` element at any depth, in document order; empty when unreadable."""
    p = _col(payload)
    return F.when(well_formed(p), F.xpath(p, F.lit(f"//{tag}/text()"))).otherwise(
        F.array().cast("array<string>"))


def trimmed_long(text: Column) -> Column:
    """Integer value of text with surrounding white space removed; null when not a number."""
    return F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("bigint")


def count_equal(texts: str | Column, value: str | Column) -> Column:
    """How many texts of an array hold the integer ``value``; 0 for a null value."""
    v = _col(value)
    n = F.size(F.filter(_col(texts), lambda t: trimmed_long(t) == v))
    return F.when(v.isNull(), F.lit(0)).otherwise(n).cast("int")


def last_int(payload: str | Column, tag: str) -> Column:
    """Integer text of the last ``tag`` element in document order; 0 when missing or not a number."""
    p = _col(payload)
    last = F.xpath_string(p, F.lit(f"(//{tag})[last()]"))
    value = F.regexp_replace(last, r"^\s+|\s+$", "").try_cast("int")
    return F.coalesce(F.when(well_formed(p), value), F.lit(0))
