"""The manifest of a dataset against a tree that is built level by level in a loop."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sluice.llm.manifest import build_manifest, folded_root, proof_digests, record_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and each leaf's siblings from its own level up."""
    nodes, proofs, covers = list(leaves), [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, wider = [], []
        for i in range(0, len(nodes), fanout):
            run = range(i, min(i + fanout, len(nodes)))
            for k in run:
                for leaf in covers[k]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != k)
            above.append(digest("".join(nodes[k] for k in run)))
            wider.append([leaf for k in run for leaf in covers[k]])
        nodes, covers = above, wider
    return nodes[0], proofs


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("fanout, levels", [(2, 10), (2, 2), (3, 1)])
def test_roots_and_proofs_equal_a_tree_built_in_a_loop(spark, fanout, levels):
    langs = ["en"] * 21 + ["é"] * 9 + [None] * 4 + [""] + ["z"] * 2
    rows = [(97 * i % 101, None if i % 5 == 0 else "té" * i, lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    made = build_manifest(docs, record_digest("doc_id", "text"), "lang", "doc_id", ["text"], fanout, levels)
    found = made.select("*", F.col("text").eqNullSafe(F.lit("tété")).alias("other"), proof_digests(F.col("proof")).alias("digests"),
                        folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
                        folded_root(record_digest(F.col("doc_id") + 1, "text"), F.col("proof")).alias("wrong")).collect()
    assert len(found) == len(rows)

    groups = {}
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(lang, []).append((doc_id, digest(field(doc_id) + field(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {lang: tree([leaf for _, leaf in groups[lang]], fanout) for lang in order}
    root, above = tree([trees[lang][0] for lang in order], fanout)
    expected = {doc_id: (leaf, trees[lang][0], root, proof + above[order.index(lang)])
                for lang in order for (doc_id, leaf), proof in zip(groups[lang], trees[lang][1])}
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["digests"]) for r in found} == expected
    assert all(r["folded"] == root and r["wrong"] != root for r in found)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, None, None)], "doc_id long, text string, lang string")
    made = build_manifest(docs, record_digest("doc_id", "text"), "lang", "doc_id").collect()
    assert sorted((r["doc_id"] or 0, r["leaf"]) for r in made) == sorted([(1, digest("1:11:a"))] * 2 + [(0, digest("--"))])
    assert build_manifest(docs.limit(0), record_digest("doc_id"), "lang", "doc_id").collect() == []
