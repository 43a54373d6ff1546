"""Groups of documents whose sets of word shingles are alike (Jaccard similarity).

1. Each text becomes a set of 64-bit shingle hashes.  Texts with equal sets are
   one node from here on.
2. The range of hashes is cut into bins.  The smallest hashes of a few bins
   together are a key, and sets that share any key may be alike: at a similarity of
   0.8 a pair shares none of the 100 keys with a probability of 1e-8.  Nodes that
   keys connect form a candidate group; most texts are in none and are done.
3. Each candidate group is compared in tiles of bounded weight.  A large group is
   cut into bands of set sizes, since alike sets lie in the same or in neighbouring
   bands, and bands into slots.  In a tile, bitmaps give each pair's overlap, or
   bound it from above if the tile has too many different shingles; pairs that
   pass such a bound are compared exactly.
4. Every link counts for both its ends, and the links connect the nodes to
   components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.words import LOWER, mix, run_hashes, shingle_set, word_hashes
from sluice.session import cut_lineage

#: Words of a shingle; a shorter text is one shingle.
SHINGLE_WORDS = 5
#: Similarity of linked documents, in percent.
ALIKE_PERCENT = 80
#: Keys of a set, and bins whose smallest hashes make a key.
KEYS, BINS_PER_KEY = 100, 8
#: Weight of a tile: shingles of its sets, and a fixed weight for each.
TILE_WEIGHT, SET_WEIGHT = 1 << 21, 1 << 8
#: Bitmaps of 32,768 bits each that tell most texts outside candidate groups, 4 MB in all.
FILTER_MAPS = 1 << 10
#: Bits of a set's bitmap at most, and 64-bit words of bitmaps compared at once.
MAP_BITS, MAP_BLOCK = 1 << 16, 1 << 16

_BIN_STARTS = np.array([(i << 64) // (KEYS * BINS_PER_KEY) for i in range(KEYS * BINS_PER_KEY)], np.uint64)
#: For each bin, the bins that it tries first, and an order of all bins.
_TRIED_FIRST = np.random.default_rng(8).integers(0, KEYS * BINS_PER_KEY, (12, KEYS * BINS_PER_KEY))
_ORDERS = np.random.default_rng(6).permuted(np.tile(np.arange(KEYS * BINS_PER_KEY, dtype=np.uint16), (KEYS * BINS_PER_KEY, 1)), axis=1)
_PLACE = np.random.default_rng(5).integers(0, 2**63, (KEYS, BINS_PER_KEY), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_shingles(text: str | None) -> np.ndarray:
    return shingle_set(word_hashes((text or "").encode().translate(LOWER)), SHINGLE_WORDS)


def candidate_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys from the smallest shingle of each bin.  An empty bin takes the shingle of the full
    bin that comes first in an order of its own, so that a key of a short text also
    needs several equal shingles."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    full = first < np.append(first[1:], len(shingles))
    filled, empty = np.flatnonzero(full), np.flatnonzero(~full)
    for tried in _TRIED_FIRST:  # most bins find a full one soon
        found = full[tried[empty]]
        first[empty[found]] = first[tried[empty[found]]]
        empty = empty[~found]
    first[empty] = first[filled[_ORDERS[np.ix_(empty, filled)].argmin(1)]]
    return mix((shingles[first].reshape(_PLACE.shape) * _PLACE).sum(1, dtype=np.uint64))


def _signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            shingles = text_shingles(text)
            if len(shingles):
                rows.append((len(shingles), int(run_hashes(shingles, len(shingles)).view(np.int64)[0]),
                             candidate_keys(shingles).view(np.int64)))
            else:
                rows.append((0, None, np.zeros(0, np.int64)))
        found = pd.DataFrame(rows, columns=["n", "node", "keys"], dtype=object)  # floats would round the nodes next to a null
        yield found.astype({"n": "int64", "node": "Int64"})


def tile_links(sets: list[np.ndarray], sides: np.ndarray, within: bool = True,
               percent: int = ALIKE_PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """Every pair of alike sets once: a set, and those it links to.  Sets of one
    side are compared with each other if ``within``, and with the other side if not."""
    sizes, sides = np.array([len(s) for s in sets]), np.asarray(sides)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.where(held > 1, np.cumsum(held > 1) - 1, -1)  # a shingle of one set is in no overlap
    columns = [c[c >= 0] for c in np.split(number[column], np.cumsum(sizes)[:-1])]
    different = int(number.max()) + 1
    bits = max(64, min(MAP_BITS, -(-different // 64) * 64))
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for i, c in enumerate(columns):
        on = np.zeros(bits, bool)
        on[c % bits] = True
        maps[i] = np.packbits(on).view(np.uint64)
    hidden = np.array([len(c) for c in columns]) - np.bitwise_count(maps).sum(1, dtype=np.int64)

    order = np.argsort(sizes, kind="stable")
    first = order if within else order[sides[order] == sides[0]]
    second = order if within else order[sides[order] != sides[0]]
    maps, second_sizes = maps[np.concatenate([first, second])], sizes[second]
    maps, second_maps = maps[:len(first)], maps[len(first):]
    step = max(1, MAP_BLOCK // (bits // 64))
    for k, i in enumerate(first):
        start = k + 1 if within else int(np.searchsorted(second_sizes, -(-sizes[i] * percent // 100)))
        end = int(np.searchsorted(second_sizes, sizes[i] * 100 // percent, "right"))
        found = []
        for at in range(start, end, step):
            part = second[at:min(end, at + step)]
            shared = np.bitwise_count(maps[k] & second_maps[at:at + len(part)]).sum(1, dtype=np.int64)
            shared += np.minimum(hidden[i], hidden[part])
            least = percent * (sizes[i] + sizes[part])
            part = part[(100 + percent) * shared >= least]
            if different > bits:
                part = part[[(100 + percent) * len(np.intersect1d(columns[i], columns[j], assume_unique=True))
                             >= percent * (sizes[i] + sizes[j]) for j in part]] if len(part) else part
            found.append(part)
        if any(map(len, found)):
            yield int(i), np.concatenate(found)


def _links_of(tile: pd.DataFrame) -> tuple[pd.DataFrame, Iterator[tuple[int, np.ndarray]]]:
    tile = tile.drop_duplicates("node", ignore_index=True)
    sets = [text_shingles(t) for t in tile["text"]]
    return tile, tile_links(sets, tile["side"].to_numpy(), bool(tile["within"][0]))


def _list_links(tile: pd.DataFrame) -> pd.DataFrame:
    tile, links = _links_of(tile)
    nodes = tile["node"].to_numpy()
    return pd.DataFrame([(nodes[i], nodes[others]) for i, others in links], columns=["set_id", "others"])


def _count_links(tile: pd.DataFrame) -> pd.DataFrame:
    """Documents that each linked node of a tile links to, and a node that stands
    for all those its links lead to."""
    tile, links = _links_of(tile)
    nodes, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
    group, linked = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    for i, others in links:
        linked[i] += copies[others].sum()
        linked[others] += copies[i]
        apart = group[others][group[others] != group[i]]
        if len(apart):
            group[np.isin(group, apart)] = group[i]
    on = linked > 0
    return pd.DataFrame({"a": nodes[on], "b": nodes[group[on]], "linked": linked[on]})


def _tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """``members`` (``group``, ``node``, ``n``) with each tile that holds them, their
    side in it, and whether it compares sets of one side.  All pairs that can be
    alike are compared in exactly one tile."""
    weight = F.sum(F.col("n") + SET_WEIGHT)
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / ALIKE_PERCENT))).cast("int")
    banded = members.withColumn("band", band)
    bands = banded.groupBy("group", "band").agg(weight.alias("weight"))
    whole, ordered = Window.partitionBy("group"), Window.partitionBy("group").orderBy("band")
    slots = F.ceil(F.col("weight") * 2 / tile_weight).cast("int")
    bands = bands.select("group", "band", (F.sum("weight").over(whole) <= tile_weight).alias("single"), slots.alias("slots"),
                         *[F.when(f("band").over(ordered) == F.col("band") + step, f(slots).over(ordered)).otherwise(0).alias(name)
                           for f, step, name in ((F.lag, -1, "below"), (F.lead, 1, "above"))])
    slot = F.pmod("node", "slots").cast("int")

    def others(count: str, pair) -> Column:
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count) - 1), pair)).otherwise(F.array())

    def tile(band, low, high, kind, within=F.lit(False)):
        return F.struct(F.xxhash64("group", band, low, high, F.lit(kind)).alias("tile"), within.alias("within"))

    own = others("slots", lambda s: tile(F.col("band"), F.least(s, F.col("slot")), F.greatest(s, F.col("slot")), 0, s == F.col("slot")))
    below = others("below", lambda s: tile(F.col("band") - 1, s, F.col("slot"), 1))
    above = others("above", lambda s: tile(F.col("band"), F.col("slot"), s, 1))
    placed = banded.join(bands, ["group", "band"]).withColumn("slot", slot)
    single = F.struct(F.xxhash64("group").alias("tile"), F.lit(True).alias("within"))
    return placed.select("node", F.when(F.col("single"), 0).otherwise(F.xxhash64("band", "slot")).alias("side"),
                         F.inline(F.when(F.col("single"), F.array(single)).otherwise(F.concat(own, below, above))))


def probably_in(rows: DataFrame, value: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose hash in column ``value`` is in the one column of
    ``wanted``, and few others, without a shuffle of ``rows``.

    Each hash has a bit in a filter of a fixed size.  The filter lets more other
    rows pass the more hashes it holds, but never loses one that is wanted.
    """
    def place(hashed: str) -> tuple[Column, Column]:
        bit = F.pmod(hashed, F.lit(FILTER_MAPS << 15))
        return F.shiftright(bit, 15).alias("__map"), bit.bitwiseAND(F.lit(32767)).alias("__bit")

    maps = wanted.select(*place(wanted.columns[0])).groupBy("__map").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    found = rows.select("*", *place(value)).join(F.broadcast(maps), "__map")
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright("__bit", 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return found.where(F.getbit(byte, F.col("__bit").bitwiseAND(F.lit(7)).cast("int")) == 1).select(rows.columns)


def _candidates(docs: DataFrame, tile_weight: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of ``docs`` with their nodes, the number of documents of each node,
    and the tiles with the texts to compare."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signature = F.pandas_udf(_signatures, "n long, node long, keys array<long>")
    signed = cut_lineage(texts.withColumn("s", signature("text")).select("doc_id", "text_hash", "s.*"), "shingle-keys")
    worded = signed.where("n > 0")
    copies = worded.select("node", "doc_id", "text_hash").distinct().groupBy("node").agg(F.count("*").alias("copies"))
    nodes = worded.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("of"), F.max("n").alias("n"),
                                       F.any_value("keys").alias("keys"))
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    hubs = keyed.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("key")).alias("b"))
    groups = components(hubs.where("a != b"))
    members = cut_lineage(nodes.drop("keys").join(groups.withColumnRenamed("root", "group"), "node").join(copies, "node"),
                          "alike-candidates")

    chosen = members.select("node", "copies", F.col("of.doc_id").alias("of_doc"), F.col("of.text_hash").alias("of_text"))
    chosen = chosen.join(probably_in(texts, "text_hash", chosen.select("of_text")), F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")))
    tiles = _tiles(members.select("group", "node", "n"), tile_weight).join(chosen.select("node", "copies", "text"), "node")
    return signed, copies, tiles


def alike_links(docs: DataFrame, tile_weight: int = TILE_WEIGHT) -> DataFrame:
    """Every pair of different shingle sets that are alike, once: ``set_id`` and
    ``other_set_id``, as :func:`alike_groups` gives them for the documents.  The
    pairs of a group can be as many as the square of its different texts."""
    *_, tiles = _candidates(docs, tile_weight)
    listed = tiles.groupBy("tile").applyInPandas(_list_links, "set_id long, others array<long>")
    return listed.select("set_id", F.explode("others").alias("other_set_id"))


def alike_groups(docs: DataFrame, tile_weight: int = TILE_WEIGHT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``set_id`` (equal for
    equal shingle sets), ``n_shingles``, ``component_id``, the smallest ``doc_id``
    among the documents that links lead to, and ``n_links``, the number of other
    documents that the document itself links with.

    Documents link when their shingle sets have a Jaccard similarity of
    ``ALIKE_PERCENT`` or more.  Texts without words (null ones, too) link with
    nothing.  Rows with an equal id but different texts are different documents,
    and rows with an equal id and text are one.
    """
    signed, copies, tiles = _candidates(docs, tile_weight)
    links = cut_lineage(tiles.groupBy("tile").applyInPandas(_count_links, "a long, b long, linked long"), "alike-links")
    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    found = copies.join(components(links.select("a", "b")).join(linked, "node"), "node", "left")

    rooted = signed.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "node").join(found, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return rooted.join(lowest, "root", "left").select(
        "doc_id", "text_hash", F.col("node").alias("set_id"), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("n_links"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are alike to one with a smaller id."""
    found = alike_groups(docs).where("doc_id != component_id").select("doc_id", "text_hash").distinct()
    keyed = docs.withColumn("__text_hash", F.xxhash64("text"))
    return keyed.join(found.withColumnRenamed("text_hash", "__text_hash"), ["doc_id", "__text_hash"], "left_anti").select(docs.columns)
