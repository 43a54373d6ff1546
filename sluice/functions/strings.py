"""String expressions with the exact splitting and slicing rules the jobs use."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_drop_trailing(text: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping leading and interior empty parts
    but dropping trailing ones.

    ``''`` gives ``['']``, a text of only separators gives ``[]`` and a text
    without a separator gives ``[text]``.  ``split`` alone would keep the
    trailing empty parts.
    """
    text = _col(text)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(text, F.lit(f"(?:{quoted})+\\z"), F.lit(""))
    return (F.when(text.isNull(), F.lit(None))
            .when((stripped == "") & (text != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def code_point_length(text: Column | str) -> Column:
    """Number of Unicode code points (an emoji counts one)."""
    return F.char_length(_col(text))


def slice_code_points(text: Column | str, start: int, end: int) -> Column:
    """Code points ``start`` to ``end - 1`` (0-based), clipped at both ends."""
    return F.substring(_col(text), start + 1, max(end - start, 0))
