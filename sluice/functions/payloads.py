"""Message and document payloads built from rows.

``to_json`` writes keys in column order, strings quoted, numbers plain, no
spaces, and leaves out null fields, which is the document format every sink
uses.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def json_text(*columns: str) -> Column:
    """JSON object text of the named columns, in order, null fields left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def csv_text(*columns: str, sep: str = ",") -> Column:
    """Fields joined by ``sep``; numbers in plain decimal, a null as ''."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string column."""
    return text.cast("binary")
