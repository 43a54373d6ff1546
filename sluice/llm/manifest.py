"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a group are the leaves of a tree, in order.  A node's label is the
interval of leaf ranks that it covers.  The parent of a node covers ``FANOUT``
times as many ranks, and the node's siblings are what is left of the parent's
interval without its own.  The roots of the groups are the leaves of one more tree.

Levels are built in buckets of ``BUCKET_LEVELS``.  A row of an intermediate table
holds the nodes that one node at the top of the bucket covers, so the tables shrink by
a factor of ``FANOUT ** BUCKET_LEVELS`` from bucket to bucket.  On the way back each
of these rows is joined with the one above whose interval contains it, and hands the
siblings found there down to its own nodes.  No row ever meets more than a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.scan import row_index
from sluice.session import cut_lineage

#: Nodes that become one, and levels whose nodes lie in one row of a table.
FANOUT, BUCKET_LEVELS = 2, 10

_STEPS = "array<array<struct<before: string, after: string>>>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 (lower-case hex) of values whose lengths are part of the input, so that
    no two different records give the same input: ``-`` for null, else the number of
    UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(digests: list[str], alone: bool, fanout: int, levels: int) -> Iterator[list[str]]:
    """The nodes of a bucket, level by level from its lowest one.  A bucket that is
    the whole tree ends at its root; any other one is as high as all."""
    level = 0
    while len(digests) > 1 if alone else level < levels:
        yield digests
        digests = [sha256("".join(digests[i:i + fanout]).encode()).hexdigest() for i in range(0, len(digests), fanout)]
        level += 1
    yield digests


def _siblings(nodes: list[list[str]], fanout: int) -> list[list[dict[str, str]]]:
    """For each lowest node of a bucket (``nodes``: its levels) and each level: the
    siblings before and after the node that covers it."""
    steps = [[] for _ in nodes[0]]
    for level, digests in enumerate(nodes[:-1]):
        covers = fanout**level
        for node in range(len(digests)):
            first = node - node % fanout  # of the parent's interval
            step = {"before": "".join(digests[first:node]), "after": "".join(digests[node + 1:first + fanout])}
            for place in steps[node * covers:(node + 1) * covers]:
                place.append(step)
    return steps


def _prove(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` (``tree``, ``rank`` from 0, ``digest``, ``row``) with ``top``, the root
    of their tree, and ``proof``, the siblings from the node up to there."""
    @F.pandas_udf("string")
    def top(digests: pd.Series, alone: pd.Series) -> pd.Series:
        return pd.Series([list(_levels(list(d), a, fanout, levels))[-1][0] for d, a in zip(digests, alone)], dtype=object)

    @F.pandas_udf(_STEPS)
    def siblings(digests: pd.Series, alone: pd.Series) -> pd.Series:
        return pd.Series([_siblings(list(_levels(list(d), a, fanout, levels)), fanout) for d, a in zip(digests, alone)],
                         dtype=object)

    buckets = []
    while True:
        bucket = F.floor(F.col("rank") / fanout**levels).alias("bucket")
        packed = nodes.groupBy("tree", bucket).agg(F.sort_array(F.collect_list(F.struct("rank", "digest", "row"))).alias("nodes"))
        packed = cut_lineage(packed, "tree-buckets")
        last = packed.groupBy("tree").agg((F.max("bucket") == 0).alias("alone"))
        packed = packed.join(last, "tree")
        buckets.append(packed)
        nodes = packed.select("tree", F.col("bucket").alias("rank"), top("nodes.digest", "alone").alias("digest"),
                              F.lit(None).cast("int").alias("row"))
        if last.where("not alone").isEmpty():
            break
    above = nodes.select("tree", F.col("rank").alias("bucket"), F.col("digest").alias("top"),
                         F.from_json(F.lit("[]"), _STEPS[6:-1]).alias("above"))
    for packed in reversed(buckets):
        inner = F.arrays_zip("nodes", siblings("nodes.digest", "alone").alias("steps"))
        found = packed.join(above, ["tree", "bucket"]).select("tree", "top", "above", F.explode(inner).alias("node"))
        proved = found.select("tree", "top", "node.nodes.*", F.concat("node.steps", "above").alias("proof"))
        above = proved.select("tree", F.col("rank").alias("bucket"), "top", F.col("proof").alias("above"))
    return proved


def build_manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: list[str] = (),
                   fanout: int = FANOUT, bucket_levels: int = BUCKET_LEVELS) -> DataFrame:
    """One row per row of ``rows``: ``order``, the columns ``keep``, ``leaf``, ``subroot``
    (the root of its group), ``root`` (of all) and ``proof``: for each level the
    digests of the siblings before and after, joined to one string each.

    Leaves ascend by ``order`` and, where that is equal, by digest; groups ascend
    bytewise.  Null comes first in both.  The last node of a level may have fewer
    siblings, or none.  An empty table gives an empty manifest.
    """
    label = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = cut_lineage(rows.select(label.alias("tree"), leaf.alias("digest"), F.struct(order, *keep).alias("row")), "leaves")
    ranked = row_index(leaves.withColumn("at", F.col(f"row.{order}")), ["tree"], ["at", "digest"], "rank")
    proved = _prove(ranked.select("tree", (F.col("rank") - 1).alias("rank"), "digest", "row"), fanout, bucket_levels)
    tops = proved.where("rank = 0").select("tree", "top").distinct()
    tops = row_index(cut_lineage(tops, "group-roots"), [], ["tree"], "rank")
    roots = _prove(tops.select(F.lit("").alias("tree"), (F.col("rank") - 1).alias("rank"), F.col("top").alias("digest"),
                               F.struct(F.col("tree").alias("of")).alias("row")), fanout, bucket_levels)
    roots = roots.select(F.col("row.of").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("above"))
    return proved.join(roots, "tree").select("row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
                                             F.concat("proof", "above").alias("proof"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``proof``: the manifest's
    root if the leaf is the one that was built into it."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digests(proof: Column) -> Column:
    """All sibling digests of ``proof`` in one string, in the order of the levels."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
