"""Admission of web pages by their addresses: explicit rules, and a tree of path
templates per host for the addresses that no rule decides.

Segments of a path that vary from page to page become wildcards.  The branches
of a node whose share of blocked pages does not differ from the node's by more
than chance are merged.  A template is rejected if the share of blocked pages
among its labelled ones, smoothed towards its host and then the whole table, is
high.  All steps are DataFrame functions, and the tree is built from counts per
template, never from the rows of a host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import cut_lineage

#: Children of a node from which chance alone would set some apart, so that a
#: branch must differ the more, the more siblings it has.
MANY_CHILDREN = 40
#: Standard errors by which a branch's share must differ to stay a branch.
DIFFERENT = 2.5
#: Labelled pages that the parent's share weighs as much as.
PRIOR_PAGES = 5.0
#: Smoothed share of blocked pages from which a template is rejected.
REJECT_FROM = 0.6


def host_of(url: Column) -> Column:
    """What stands behind the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (verdict, host and start of the path) that fits,
    and its verdict; null where none does.  A rule fits its host's subdomains."""
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def path_segments(path: Column) -> Column:
    """All segments of a path, numbers replaced by ``{n}``."""
    return F.filter(F.split(F.regexp_replace(path, "[0-9]+", "{n}"), "/"), lambda s: s != "")


def _surprise(n: Column, share: Column, expected: Column) -> Column:
    """Minus the logarithm of a bound on the chance that ``n`` pages have a share
    as far from the expected one as ``share``."""
    def part(p, q):
        return F.when(p > 0, p * F.ln(p / q)).otherwise(0.0)
    return n * (part(share, expected) + part(1 - share, 1 - expected))


def template_shares(pages: DataFrame) -> DataFrame:
    """Templates of ``pages`` (``host``, ``segments`` and ``label``: true if blocked,
    null if unlabelled) with their smoothed share of blocked pages, by the
    segments as they stand in the pages.  The tree grows until every path has ended."""
    tree = pages.groupBy("host", "segments").agg(F.count("label").alias("n"), F.count_if("label").alias("bad"))
    tree = cut_lineage(tree.withColumn("node", F.lit("")), "url-templates")
    everywhere = tree.agg((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).first()[0]
    hosts = tree.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    shares = hosts.select("host", F.lit("").alias("node"), _smoothed(F.lit(everywhere)).alias("share"))
    for level in range(tree.agg(F.max(F.size("segments"))).first()[0] or 0):
        # Children of a node, as counts.  Those that are not apart are one wildcard.
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        children = tree.groupBy("host", "node", segment.alias("segment")).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        nodes = children.groupBy("host", "node").agg(F.count("*").alias("children"), F.sum("n").alias("node_n"),
                                                     F.sum("bad").alias("node_bad"))
        rate = F.try_divide("node_bad", "node_n")
        error = F.sqrt(F.try_divide(rate * (1 - rate), F.col("n")))
        apart = (F.col("n") > 0) & (F.abs(F.try_divide("bad", "n") - rate) > DIFFERENT * error)
        sure = _surprise(F.col("n"), F.try_divide("bad", "n"), rate) > DIFFERENT**2 / 2 + F.ln("children")
        branch = F.when(apart & ((F.col("children") <= MANY_CHILDREN) | sure), F.col("segment")).otherwise("*")
        child = F.when(F.col("segment") == "", F.col("node")).otherwise(F.concat_ws("/", "node", branch))
        named = children.join(nodes, ["host", "node"]).select("host", "node", "segment", child.alias("child"))
        tree = cut_lineage(tree.withColumn("segment", segment).join(named, ["host", "node", "segment"])
                           .drop("segment").withColumnsRenamed({"node": "parent", "child": "node"}), "url-templates")
        grown = tree.groupBy("host", "parent", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        prior = shares.select("host", F.col("node").alias("parent"), F.col("share").alias("prior"))
        ended = F.col("node") == F.col("parent")  # the path has no such level; the node's own share stands
        shares = (grown.join(prior, ["host", "parent"])
                  .select("host", "node", F.when(ended, F.col("prior")).otherwise(_smoothed(F.col("prior"))).alias("share")))
        tree = tree.drop("parent")
    return tree.join(shares, ["host", "node"]).select("host", "segments", F.col("node").alias("template"), "share")


def _smoothed(prior: Column) -> Column:
    return (F.col("bad") + PRIOR_PAGES * prior) / (F.col("n") + PRIOR_PAGES)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    (``allow`` or ``block``), the path's ``template`` and its smoothed ``share`` of
    blocked pages, one row per row of ``pages``.

    The pages that a rule decides are the labelled ones from which the templates
    of the others are judged.
    """
    host, path = F.col("host"), F.col("path")
    rule, decided = rule_for(host, path, rules)
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.select("*", rule.alias("rule"), decided.alias("decided"), path_segments(path).alias("segments"))
    shares = template_shares(judged.select("host", "segments", (F.col("decided") == "block").alias("label")))
    keys = [judged["host"] == shares["host"], judged["segments"] == shares["segments"]]
    learned = F.when(F.col("share") >= REJECT_FROM, "block").otherwise("allow")
    return judged.join(shares, keys, "left").select(
        "page_id", judged["host"], "path", "rule", F.coalesce("decided", learned).alias("verdict"), "template", "share")
