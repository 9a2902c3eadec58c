"""Documents linked by the Jaccard similarity of their word shingles, by a prefix-tree join.

Two similar sets must share one of their rarest shingles, which brings all sets that can be
similar into common blocks. A block's sets are stored, in one global order with frequent
shingles first, in a prefix tree. Each set walks down the tree: sets that begin alike share
the overlap counted so far, and a branch is left as soon as the shingles that remain on
either side cannot reach the similarity asked for. Only links between sets not yet joined
are looked for, so a crowd of copies takes time in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.near_copies import connected_classes
from starmart.llm.shared import read_texts, small_side, stored
from starmart.llm.words import hash_shingles, hash_words, text_slices

STEP = 16  # shingles on one edge of the tree

_SPACE = np.ones(256, bool)
_SPACE[[32, *range(9, 14)]] = False


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``size`` words; sets link when 100 * intersection >= ``percent`` * union.

    ``spare`` percent of a set's shingles, beyond those that must hold a shared one, are
    looked at to choose the rarest among them. ``block`` is how many shingles one task
    holds; larger blocks are joined part by part.
    """

    size: int = 5
    percent: int = 80
    spare: int = 30
    block: int = 1 << 22

    def overlap(self, n):
        """The least number of shingles that a set of ``n`` shares with any similar one."""
        return -(-self.percent * n // 100)

    def shared(self, n):
        """How many of the ``looked_at`` shingles two similar sets of ``n`` or more share."""
        return np.maximum(1, self.spare * n // 100)

    def looked_at(self, n):
        return n - self.overlap(n) + self.shared(n)

    def telling(self, n):
        """How many of the shingles looked at, rarest first, hold one that similar sets share."""
        return self.looked_at(n) - self.shared(self.overlap(n)) + 1


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; null and wordless texts have none."""
    for _, part in text_slices(texts):
        shingles, owner = hash_shingles(*hash_words(part, word_bytes=_SPACE, lower=pc.ascii_lower), size)
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(part) + 1))
        shingles = shingles[order]
        for first, last in zip(ends, ends[1:]):
            yield np.unique(shingles[first:last])


def _lists(arrays: list, value_type: pa.DataType) -> pa.Array:
    offsets = np.r_[0, np.cumsum([len(a) for a in arrays])]
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64), value_type))


def _signature(how: Similarity) -> Column:
    """Column function: a text's number of shingles, and those of the least hashes."""

    @F.arrow_udf("struct<n: long, shingles: array<long>>")
    def signature(texts: pa.Array) -> pa.Array:
        sizes, found = [], []
        for shingles in shingle_sets(texts, how.size):
            sizes.append(len(shingles))
            found.append(shingles[:how.looked_at(len(shingles))] if len(shingles) else shingles)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), _lists(found, pa.int64())], ["n", "shingles"])

    return signature


def _whole_set(how: Similarity) -> Column:
    @F.arrow_udf("array<long>")
    def whole(texts: pa.Array) -> pa.Array:
        return _lists(list(shingle_sets(texts, how.size)), pa.int64())

    return whole


class PrefixTree:
    """Sets of shingles in a tree, level by level; ``order`` lists the sets as they are stored.

    Sets are numbers ascending in the global order. Level k holds a node for every distinct
    beginning of STEP * (k + 1) shingles, with its last STEP ones.
    """

    def __init__(self, sets: list[np.ndarray], universe: int):
        self.mark = np.zeros(universe + 1, np.uint8)
        self.order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()))
        self.sizes = np.array([len(sets[i]) for i in self.order])
        steps = -(-self.sizes // STEP)
        starts = np.cumsum(steps) - steps
        pieces = np.full((steps.sum(), STEP), universe, np.uint32)
        for i, start in zip(self.order, starts):
            pieces.reshape(-1)[start * STEP:start * STEP + len(sets[i])] = sets[i]
        self.levels = []
        above = np.zeros(len(sets), np.int64)
        live = np.arange(len(sets))
        for k in range(int(steps.max(initial=0))):
            live = live[steps[live] > k]
            edges = pieces[starts[live] + k]
            same = (edges[1:] == edges[:-1]).all(1) & (above[live[1:]] == above[live[:-1]])
            first = np.flatnonzero(np.r_[True, ~same])
            node = np.cumsum(np.r_[True, ~same]) - 1
            sizes, ending = self.sizes[live], steps[live] == k + 1
            last = np.where(edges == universe, 0, edges).max(1)
            self.levels.append((above[live[first]], edges[first], last[first], live[first],
                                live[np.r_[first[1:], len(live)] - 1] + 1, np.minimum.reduceat(sizes, first),
                                np.maximum.reduceat(sizes, first), live[ending], node[ending]))
            above[live] = node

    def similar(self, wanted: np.ndarray, open_sets: np.ndarray, percent: int) -> np.ndarray:
        """Places in ``order`` of the sets, among ``open_sets``, that are similar to ``wanted``."""
        before = np.r_[0, np.cumsum(open_sets)]
        self.mark[wanted] = 1
        overlap, kept, found = np.zeros(1, np.int64), np.ones(1, bool), []
        for k, (parent, edges, last, low, high, least, most, ends, end_nodes) in enumerate(self.levels):
            go = np.flatnonzero(kept[parent] & (before[high] > before[low]))
            if not len(go):
                break
            counted = np.zeros(len(parent), np.int64)
            counted[go] = overlap[parent[go]] + self.mark[edges[go]].sum(1)
            reached = np.zeros(len(parent), bool)
            reached[go] = True
            done = reached[end_nodes] & open_sets[ends]
            done, nodes = ends[done], end_nodes[done]
            found.append(done[(100 + percent) * counted[nodes] >= percent * (len(wanted) + self.sizes[done])])
            left = np.minimum(len(wanted) - np.searchsorted(wanted, last[go], "right"), most[go] - STEP * (k + 1))
            reached[go] = (100 + percent) * (counted[go] + np.maximum(left, 0)) >= percent * (len(wanted) + least[go])
            overlap, kept = counted, reached
        self.mark[wanted] = 0
        return np.concatenate(found) if found else np.empty(0, np.int64)


def joined_classes(sets: list[np.ndarray], classes: np.ndarray, asking: np.ndarray, percent: int) -> np.ndarray:
    """Classes of the sets, merged wherever a set of ``asking`` is similar to one of another class."""
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.uint32)
    rank[np.lexsort((values, -counts))] = np.arange(len(values), dtype=np.uint32)
    ends = np.cumsum([len(s) for s in sets])[:-1]
    alone = np.array([(c == 1).mean() for c in np.split(counts[places], ends)])
    ranked = [np.sort(part) for part in np.split(rank[places], ends)]
    tree = PrefixTree(ranked, len(values))
    classes, place = classes[tree.order], np.argsort(tree.order)
    # Sets with few shingles of their own are like most others, and merge a crowd at once.
    for i in np.argsort(alone, kind="stable"):
        others = classes != classes[place[i]]
        if asking[i] and others.any():
            near = tree.similar(ranked[i], others, percent)
            if len(near):
                classes[np.isin(classes, classes[near])] = classes[place[i]]
    return classes[place]


def _links_of_blocks(how: Similarity):
    """Map function over rows sorted by block: each set with one that stands for its merged class."""

    def rows_of(batches):
        for batch in batches:
            block, digest, root, asks, shingles = batch.columns
            values = shingles.flatten().to_numpy()
            ends = np.r_[0, np.cumsum(pc.list_value_length(shingles).to_numpy(zero_copy_only=False))].astype(np.int64)
            for i, row in enumerate(zip(block.to_pylist(), digest.to_pylist(), root.to_pylist(), asks.to_pylist())):
                yield (*row, values[ends[i]:ends[i + 1]].copy())

    def search(batches):
        for _, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            _, _, roots, asking, sets = zip(*rows)
            names, classes = np.unique(np.array(roots, object), return_inverse=True)
            if len(names) < 2 or not any(asking):
                continue
            merged = joined_classes(list(sets), classes, np.array(asking), how.percent)
            moved = np.unique(np.stack([classes, merged])[:, classes != merged], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([names[c] for c in side], pa.binary()) for side in moved],
                                             names=["a", "b"])

    return search


def _links(sets: DataFrame, how: Similarity, *group: str) -> DataFrame:
    """Classes (a, b) of the sets that a search within each group links."""
    rows = sets.select(F.xxhash64(*group).alias("group"), "digest", "root", "asks", "shingles")
    return stored(rows.repartition("group").sortWithinPartitions("group")
                  .mapInArrow(_links_of_blocks(how), "a binary, b binary"), "links")


def _candidates(signed: DataFrame, how: Similarity) -> DataFrame:
    """(node, own, block): sets that share one of their rarest shingles, directly or through others.

    ``own`` counts the shingles looked at that no other set has.
    """
    n = F.col("n")
    overlap = lambda x: F.ceil(x * how.percent / 100)
    shared = lambda x: F.greatest(F.lit(1), F.floor(x * how.spare / 100))
    looked_at = n - overlap(n) + shared(n)
    own = looked_at - F.size("common")
    telling = looked_at - shared(overlap(n)) + 1
    spread = (signed.select("node", "n", F.explode("shingles").alias("shingle"))
              .withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1"))
    held = stored(spread.groupBy("node", "n").agg(F.array_sort(F.collect_set(F.struct("df", "shingle"))).alias("common"))
                  .select("node", own.alias("own"),
                          F.slice("common", F.lit(1), F.greatest(F.lit(0), telling - own).cast("int"))["shingle"].alias("telling")),
                  "telling")
    blocks = _sharing(held.select("node", F.explode("telling").alias("shingle")))
    return blocks.join(held.select("node", "own"), "node").select("node", "own", "block")


def _sharing(held: DataFrame) -> DataFrame:
    """(node, block) of all nodes of ``held`` (node, shingle) that shared shingles connect.

    Each round joins every class to the least one it shares a shingle with. That takes one
    link a class, where listing all that share a shingle would grow with the crowds' squares.
    """
    blocks = None
    while True:
        ends = held.groupBy("shingle").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
        held = stored(held.join(ends.drop("last"), "shingle"), "sharing")
        nearest = held.groupBy("node").agg(F.min("first").alias("first")).where("node <> first")
        joined = connected_classes(nearest, "node", "first", "blocks")
        if blocks is None:
            blocks = joined.withColumnRenamed("root", "block")
        elif joined.isEmpty():
            return blocks
        else:
            up = joined.select(F.col("node").alias("block"), "root")
            blocks = stored(blocks.join(up, "block", "left").select("node", F.coalesce("root", "block").alias("block")), "blocks")
        held = held.join(joined, "node", "left").select(F.coalesce("root", "node").alias("node"), "shingle").distinct()


def _links_of_large(sets: DataFrame, sizes: DataFrame, how: Similarity) -> DataFrame:
    """Links within blocks too large for one task.

    Every part of a block is searched together with the block's most central sets, which
    joins most of a crowd. Then the sets outside each block's largest class, and only those,
    are compared with every part.
    """
    parts = sizes.select("block", F.ceil(F.col("volume") / how.block).alias("parts"))
    large = sets.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("digest"), F.col("parts")))
    by_centre = Window.partitionBy("block").orderBy("own", "digest")
    central = large.withColumn("place", F.row_number().over(by_centre)).where("place <= 16").drop("place")
    everywhere = lambda rows: rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    first = _links(large.unionByName(everywhere(central)), how, "block", "part")

    roots = connected_classes(first, "a", "b").select(F.col("node").alias("digest"), F.col("root").alias("joined"))
    large = stored(large.join(roots, "digest", "left").withColumn("root", F.coalesce("joined", "digest")).drop("joined"), "large")
    classes = large.groupBy("block", "root").agg(F.count("*").alias("members"))
    most = classes.groupBy("block").agg(F.max_by("root", F.struct("members", "root")).alias("most"))
    strays = large.join(most, "block").where("root <> most").drop("most")
    batches = strays.groupBy("block").agg(F.ceil(F.sum(F.size("shingles")) / how.block).alias("batches"))
    strays = everywhere(strays.join(batches, "block").withColumn("batch", F.pmod(F.xxhash64("digest", F.lit(1)), F.col("batches"))))
    asked = (large.join(batches, "block").withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)))
             .withColumn("asks", F.lit(False)))
    return first.unionByName(_links(strays.unionByName(asked), how, "block", "part", "batch"))


def similar_components(docs: DataFrame, how: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, n_shingles, component_id) for every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text
    of fewer words than a shingle takes is one shingle; null, empty and blank texts have
    none, are linked with nothing and name their own component. ``component_id`` is the
    least key that links lead to. Repeated rows each get a row and are linked by their
    text. A null key never names a component unless all its keys are null.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("key", F.unhex(F.md5("text")).alias("digest"), F.xxhash64("text").alias("node"), "text")
    signed = stored(rows.withColumn("s", _signature(how)("text")).select("key", "digest", "node", "s.n", "s.shingles"), "shingles")

    copies = small_side(stored(signed.where("n > 0").groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
                               .where("copies > 1").drop("copies"), "copies"))
    once = lambda df: df.join(copies, "digest", "left").where("first is null or key <=> first").drop("first")
    blocks = small_side(stored(_candidates(once(signed.where("n > 0")), how), "candidates"))
    sets = stored(once(rows.join(blocks, "node"))
                  .select("block", "own", "digest", F.col("digest").alias("root"), F.lit(True).alias("asks"),
                          _whole_set(how)("text").alias("shingles")), "sets")
    sizes = stored(sets.groupBy("block").agg(F.sum(F.size("shingles")).alias("volume")), "sizes").where(F.col("volume") > how.block)
    links = _links(sets.join(sizes, "block", "left_anti"), how, "block")
    if not sizes.isEmpty():
        links = links.unionByName(_links_of_large(sets, sizes, how))

    linked = connected_classes(links, "a", "b").select(F.col("node").alias("digest"), F.col("root").alias("joined"))
    member = (signed.select("key", "digest", "n").join(linked, "digest", "left")
              .select("key", "n", F.when(F.col("n") > 0, F.coalesce("joined", "digest")).alias("root")))
    least = small_side(stored(member.where("root is not null").groupBy("root").agg(F.min("key").alias("least"), F.count("*").alias("members"))
                              .where("members > 1").drop("members"), "least"))
    return member.join(least, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))


def run_similar_components(spark: SparkSession, location: str) -> DataFrame:
    """Components of documents that share at least four fifths of their five-word shingles."""
    return similar_components(read_texts(spark, location, "documents"))
