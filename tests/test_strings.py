"""Splitting keeps leading and interior empty parts and drops trailing ones,
checked against a plain Python rule on many generated texts."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from sluice.functions.strings import code_point_length, slice_code_points, split_drop_trailing


def split_rule(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXTS = st.lists(st.text(alphabet="a_ \té\U0001F600", max_size=12), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_split_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(split_drop_trailing("t", "_").alias("u"), split_drop_trailing("t", " ").alias("s"),
                    code_point_length("t").alias("n"), slice_code_points("t", 2, 5).alias("p")).collect()
    for text, row in zip(texts, got):
        assert row.u == split_rule(text, "_")
        assert row.s == split_rule(text, " ")
        assert row.n == len(text)
        assert row.p == text[2:5]
