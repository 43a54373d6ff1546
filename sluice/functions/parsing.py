"""Strict parsing of delimited text into typed readings.

A field is an integer only when it is an optional ``-`` followed by ASCII
digits, with nothing around it, and fits the target type.  Casting alone would
trim spaces and accept other forms, so the pattern is checked first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

#: An optional minus sign and ASCII digits, anchored at the absolute end.
INTEGER_PATTERN = "^-?[0-9]+\\z"


def strict_integer(field: Column, type_name: str) -> Column:
    """``field`` as ``type_name`` if it is a plain integer that fits, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(type_name))


def parse_sensor_csv(text: Column, sep: str = ",") -> tuple[Column, Column, Column, Column]:
    """Parse ``id,ts,vc`` text (fields separated by ``sep``) without trimming.

    Returns ``(id, ts, vc, reason)``; ``reason`` is null for a readable line and
    otherwise names the first rule the line breaks.  Fields after the third
    are ignored.
    """
    parts = F.split(text, re.escape(sep), -1)
    id_, ts_txt, vc_txt = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ts = strict_integer(ts_txt, "bigint")
    vc = strict_integer(vc_txt, "int")
    reason = (F.when(text.isNull(), F.lit("null value"))
              .when(F.size(parts) < 3, F.lit("fewer than three fields"))
              .when(id_ == "", F.lit("empty id"))
              .when(ts.isNull(), F.lit("ts is not an integer"))
              .when(vc.isNull(), F.lit("vc is not an integer")))
    return id_, ts, vc, reason
