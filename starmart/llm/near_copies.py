"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

Every text becomes a weighted set of five-word shingles. Improved consistent weighted
sampling draws hashes that two texts share with a probability equal to their weighted
Jaccard similarity. Texts that agree on a band of hashes are compared with up to three
texts of that band on the full weighted sets, and linked texts form classes. One of the
three is the most central, as edited copies often resemble only their original. Where more
than three texts share a band and are not one class yet, every text then meets those of all
other classes, and only pairs that cannot be similar are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts, small_side, stored
from starmart.llm.words import hash_shingles, hash_words, mix, text_slices

DF_BITS = 18
KEY_BITS = 44
SKETCH_BITS = 256
PIECE_ROWS = 1024
OUTLINE_BINS = 256
CROWD_ROWS = 4096


@dataclass(frozen=True)
class Sampling:
    """How shingles are sampled and compared.

    ``bands`` of ``rows`` hashes bring texts of similarity 0.8 together with 99.9 %
    probability.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 10
    rows: int = 3
    seed: int = 11

    def hashes(self) -> int:
        return self.bands * self.rows


def _weighted_set(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order: (text index, 44-bit hash, occurrences)."""
    shingles, owner = hash_shingles(*hash_words(texts), size)
    keys = (owner.astype(np.uint64) << np.uint64(KEY_BITS)) | (shingles >> np.uint64(64 - KEY_BITS))
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    counts = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    return (keys >> np.uint64(KEY_BITS)).astype(np.int64), keys & np.uint64((1 << KEY_BITS) - 1), counts


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(KEY_BITS - DF_BITS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, text: str, size: int) -> np.ndarray:
    """Share of all documents per hashed shingle, in a table of fixed size."""

    def count(batches):
        total, n = np.zeros(1 << DF_BITS, np.int64), 0
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                total += np.bincount(_bucket(_weighted_set(part, size)[1]), minlength=1 << DF_BITS)
            n += len(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[used, -1], pa.int32()), pa.array(np.r_[total[used], n])],
                                         names=["bucket", "n"])

    sums = (texts.select(text).mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = dict(zip(sums["bucket"], sums["n"]))
    docs = max(1, counts.pop(-1, 1))
    shares = np.zeros(1 << DF_BITS, np.float32)
    shares[list(counts)] = np.array(list(counts.values()), np.float64) / docs
    return np.minimum(shares, 1)


def _weights(keys: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Damped term frequency by inverse document frequency N / (N + df).

    The inverse frequency stays between 0.5 and 1, so a group of copies that makes up
    a third of the corpus still looks similar to itself.
    """
    return ((1 + np.log(counts)) / (1 + shares[_bucket(keys)])).astype(np.float32)


def sample_hashes(owner: np.ndarray, keys: np.ndarray, weights: np.ndarray, count: int, seed: int) -> np.ndarray:
    """``count`` consistent weighted samples of each text present in ``owner``.

    For shingle weight S and variates r, c ~ Gamma(2, 1) and b ~ U(0, 1) fixed by the
    shingle: t = floor(ln S / r + b), and the shingle with the least
    ln a = ln c - r (t - b + 1) is the sample. Its ln a names shingle and t at once.
    """
    random = np.random.default_rng(seed)
    factors = random.integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    scale = random.gamma(2, 1, 4096).astype(np.float32) + np.float32(1e-3)
    shift = random.random(4096, np.float32)
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    logs = np.log(weights)
    found = np.empty((len(starts), count), np.uint32)
    low, unit = np.uint64((1 << 24) - 1), np.float32(2.0**-24)
    for i, factor in enumerate(factors):
        h = mix(keys * factor)
        at = (h >> np.uint64(52)).astype(np.int64)
        r, b = scale[at], shift[at]
        u = ((h & low).astype(np.float32) + np.float32(0.5)) * unit
        v = (((h >> np.uint64(24)) & low).astype(np.float32) + np.float32(0.5)) * unit
        least = np.log(-np.log(u * v)) - r * (np.floor(logs / r + b) - b + 1)
        found[:, i] = np.minimum.reduceat(least, starts).view(np.uint32)
    return found


def _band_keys(samples: np.ndarray, how: Sampling) -> np.ndarray:
    groups = [range(b * how.rows, (b + 1) * how.rows) for b in range(how.bands)]
    keys = np.zeros((len(samples), len(groups)), np.uint64)
    for b, group in enumerate(groups):
        for i in group:
            keys[:, b] = mix(keys[:, b] * np.uint64(31) + samples[:, i] + np.uint64(b))
    return keys


def _sketch(owner: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """``SKETCH_BITS`` bits of each of ``count`` texts, as 64-bit numbers.

    Shingles are dealt over the bits by hash and the least of each sets its bit or not, so
    two texts agree on a bit more often the more shingles they share.
    """
    place = owner * SKETCH_BITS + (keys >> np.uint64(KEY_BITS - 8)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][:len(place)])
    bits = np.zeros(count * SKETCH_BITS, np.uint8)
    bits[place[first]] = mix(keys[first] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)
    return np.packbits(bits).view(np.int64)


def _outline(owner: np.ndarray, keys: np.ndarray, weights: np.ndarray, count: int) -> list:
    """Weight of each text's shingles in ``OUTLINE_BINS`` bins by hash, rounded up to half precision.

    Two texts share at most the sum of the lesser weights of each bin.
    """
    place = owner * OUTLINE_BINS + (keys >> np.uint64(8)).astype(np.int64) % OUTLINE_BINS
    bins = np.bincount(place, weights, count * OUTLINE_BINS).reshape(count, OUTLINE_BINS) * 1.001
    with np.errstate(over="ignore"):
        return [row.tobytes() for row in bins.astype(np.float16)]


def _signatures(shares, how: Sampling):
    """Column function: a text's total weight, its sketch, outline and band keys (none without words)."""
    width = how.bands

    @F.arrow_udf("struct<weight: double, sketch: array<long>, outline: binary, keys: array<long>>")
    def signature(texts: pa.Array) -> pa.Array:
        weights, keys, lengths = [np.empty(0)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        sketches, outlines = [np.empty(0, np.int64)], []
        for _, part in text_slices(texts, 1 << 18):
            owner, shingles, counts = _weighted_set(part, how.shingle)
            sketches.append(_sketch(owner, shingles, len(part)))
            size = np.zeros(len(part), np.int64)
            w = _weights(shingles, counts, shares.value)
            outlines += _outline(owner, shingles, w, len(part))
            if len(owner):
                weights.append(np.bincount(owner, w, len(part)))
                found = sample_hashes(owner, shingles, w, how.hashes(), how.seed)
                keys.append(_band_keys(found, how).view(np.int64).ravel())
                size[np.unique(owner)] = width
            else:
                weights.append(np.zeros(len(part)))
            lengths.append(size)
        offsets = np.r_[0, np.cumsum(np.concatenate(lengths))]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys)))
        places = np.arange(len(offsets)) * (SKETCH_BITS // 64)
        sketch = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(np.concatenate(sketches)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(weights)), sketch, pa.array(outlines, pa.binary()), lists],
                                          ["weight", "sketch", "outline", "keys"])

    return signature


def _similarity(shares, how: Sampling):
    """Column function: exact weighted Jaccard similarity of two texts."""

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for first, part in text_slices(left, 1 << 18):
            both = [_weighted_set(side, how.shingle) for side in (part, right.slice(first, len(part)).cast(part.type))]
            (ao, ak, ac), (bo, bk, bc) = both
            a = (ao.astype(np.uint64) << np.uint64(KEY_BITS)) | ak
            b = (bo.astype(np.uint64) << np.uint64(KEY_BITS)) | bk
            wa, wb = _weights(ak, ac, shares.value), _weights(bk, bc, shares.value)
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            shared = np.bincount(ao[i], np.minimum(wa[i], wb[j]), len(part))
            total = np.bincount(ao, wa, len(part)) + np.bincount(bo, wb, len(part)) - shared
            found.append(shared / np.maximum(total, 1e-12))
        return pa.array(np.concatenate(found) if found else np.empty(0))

    return similarity


def connected_classes(links: DataFrame, left: str, right: str, job: str = "classes") -> DataFrame:
    """(node, root) of every linked node: the least node that links lead to.

    Each round passes the least root to neighbours and then to the root's own root, so
    a chain shortens by half; every round's state is written to the shared folder.
    """
    edges = stored(links.select(F.col(left).alias("a"), F.col(right).alias("b"))
                   .unionByName(links.select(F.col(right).alias("a"), F.col(left).alias("b"))).distinct(), job)
    state = stored(edges.groupBy("a").agg(F.min("b").alias("b"))
                   .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), job)
    while True:
        heard = (edges.join(state, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("heard")))
        nearer = state.join(heard, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "heard").alias("root"))
        up = state.select(F.col("node").alias("at"), F.col("root").alias("above"))
        step = stored(nearer.join(up, F.col("root") == F.col("at")).select("node", "old", F.col("above").alias("root")), job)
        state = step.select("node", "root")
        if step.where("old <> root").isEmpty():
            return state


def _sum_bits(batches):
    """Per bucket of a batch, how many more members have each bit of the sketch than lack it."""
    for batch in batches:
        if not len(batch):
            continue
        at = pd.MultiIndex.from_arrays([batch.column(0).to_numpy(), batch.column(1).to_numpy()]).factorize()[0]
        order = np.argsort(at, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(at[order]) != 0])
        bits = np.unpackbits(batch.column(2).flatten().to_numpy().view(np.uint8)).reshape(len(batch), SKETCH_BITS)
        sums = np.add.reduceat(bits[order].astype(np.int32) * 2 - 1, starts, axis=0, dtype=np.int32)
        first = pa.array(order[starts])
        yield pa.RecordBatch.from_arrays([batch.column(0).take(first), batch.column(1).take(first),
                                          pa.array([row.tobytes() for row in sums], pa.binary())],
                                         names=["band", "bucket", "sums"])


def _majority(sums: pa.Array) -> pa.Array:
    """The sketch that has each bit as most members do, from partial sums."""
    found = [np.packbits(np.frombuffer(b"".join(parts), np.int32).reshape(-1, SKETCH_BITS).sum(0, dtype=np.int64) > 0).view(np.int64)
             for parts in sums.to_pylist()]
    return pa.array(found, pa.list_(pa.int64()))


def _centres(banded: DataFrame, crowded: DataFrame) -> DataFrame:
    """The most central member of each bucket of ``crowded``: nearest to what most members share.

    Members are summed in pieces of about ``PIECE_ROWS``, so no task reads a large bucket whole.
    """
    members = banded.join(crowded.select("band", "bucket", "n"), ["band", "bucket"])
    piece = F.pmod(F.xxhash64("digest"), F.ceil(F.col("n") / PIECE_ROWS))
    pieces = (members.select("band", "bucket", "sketch", piece.alias("piece")).repartition("band", "bucket", "piece")
              .sortWithinPartitions("band", "bucket").select("band", "bucket", "sketch"))
    common = (pieces.mapInArrow(_sum_bits, "band int, bucket long, sums binary").groupBy("band", "bucket")
              .agg(F.collect_list("sums").alias("sums")).select("band", "bucket", F.arrow_udf(_majority, "array<long>")("sums").alias("common")))
    apart = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("common")[i])) for i in range(SKETCH_BITS // 64))
    nearest = F.struct(apart.alias("apart"), "digest", "root", "weight")
    return (banded.join(common, ["band", "bucket"]).groupBy("band", "bucket").agg(F.min(nearest).alias("centre"))
            .select("band", "bucket", F.struct("centre.digest", "centre.root", "centre.weight").alias("centre")))


def _leaders(banded: DataFrame) -> DataFrame:
    """Two members of each bucket, of different classes (``root``) where it holds several,
    and of more than three members the most central one.

    Which the two are differs from band to band.
    """
    ranked = F.struct(F.xxhash64("root", "band").alias("class"), F.xxhash64("digest", "band").alias("order"),
                      "digest", "root", "weight")
    short = lambda c: F.struct(f"{c}.digest", f"{c}.root", f"{c}.weight").alias(c)
    ends = stored(banded.groupBy("band", "bucket")
                  .agg(F.min(ranked).alias("first"), F.max(ranked).alias("last"), F.count("*").alias("n"))
                  .where("first.root <> last.root").select("band", "bucket", "n", short("first"), short("last")), "ends")
    return ends.join(_centres(banded, ends.where("n > 3")), ["band", "bucket"], "left")


def _pairs(banded: DataFrame, leaders: DataFrame, how: Sampling) -> DataFrame:
    """Members and leaders of a bucket whose classes differ and whose weights allow a link."""
    both = leaders.select("band", "bucket", F.explode(F.array_compact(F.array("first", "last", "centre"))).alias("l"))
    swap = F.col("digest") > F.col("l.digest")
    one, other = (F.struct(F.col(f"{side}digest").alias("digest"), F.col(f"{side}root").alias("root")) for side in ("", "l."))
    return (banded.join(both, ["band", "bucket"]).where("root <> l.root")
            .where(F.least("weight", "l.weight") >= how.threshold * F.greatest("weight", "l.weight"))
            .select(F.when(swap, other).otherwise(one).alias("x"), F.when(swap, one).otherwise(other).alias("y"))
            .select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b"),
                    F.col("x.root").alias("root_a"), F.col("y.root").alias("root_b")).distinct())


def _meet(how: Sampling):
    """Group function: pairs of texts that ask with others, of different classes and maybe similar."""

    def meet(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks, apart = (group[c].to_numpy() for c in ("asks", "apart"))
        digest, root = group["digest"], group["root"]
        order, kind = (c.combine_chunks().dictionary_encode().indices.to_numpy() for c in (digest, root))
        weight = group["weight"].to_numpy()
        bins = np.frombuffer(b"".join(group["outline"].to_pylist()), np.float16).reshape(-1, OUTLINE_BINS).astype(np.float32)
        others, left, right = np.flatnonzero(~asks), [], []
        for i in np.flatnonzero(asks):
            # Two texts that both ask meet from one side only.
            at = others[(kind[others] != kind[i]) & (~apart[others] | (order[others] > order[i]))]
            at = at[np.minimum(weight[at], weight[i]) >= how.threshold * np.maximum(weight[at], weight[i])]
            most = np.minimum(bins[at], bins[i]).sum(1)
            at = at[most * (1 + how.threshold) >= how.threshold * (weight[at] + weight[i])]
            left.append(np.full(len(at), i))
            right.append(at)
        left, right = (np.concatenate([np.empty(0, np.int64), *side]).astype(np.int64) for side in (left, right))
        return pa.table({"a": digest.take(left), "b": digest.take(right), "root_a": root.take(left), "root_b": root.take(right)})

    return meet


def _across_classes(members: DataFrame, how: Sampling) -> DataFrame:
    """All pairs of different classes (``root``) within a bucket that may be similar.

    In each bucket the texts outside its largest class meet all others. Both sides are dealt
    into pieces of about ``CROWD_ROWS``, so no task holds a large bucket whole.
    """
    classes = members.groupBy("band", "bucket", "root").agg(F.count("*").alias("n"))
    mixed = (classes.groupBy("band", "bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("largest"))
             .where("n > largest.n"))
    pieces = lambda rows: F.ceil(rows / CROWD_ROWS).cast("int")
    dealt = (members.join(mixed, ["band", "bucket"])
             .select("band", "bucket", "digest", "root", "weight", "outline", (F.col("root") != F.col("largest.root")).alias("apart"),
                     pieces(F.col("n") - F.col("largest.n")).alias("asking"), pieces(F.col("n")).alias("asked")))
    place = lambda count: F.pmod(F.xxhash64("digest"), count).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["band", "bucket", "digest", "root", "weight", "outline", "apart"]
    asking = dealt.where("apart").select(*columns, F.lit(True).alias("asks"), place("asking").alias("i"), each("asked").alias("j"))
    asked = dealt.select(*columns, F.lit(False).alias("asks"), each("asking").alias("i"), place("asked").alias("j"))
    met = (asking.unionByName(asked).groupBy("band", "bucket", "i", "j")
           .applyInArrow(_meet(how), "a binary, b binary, root_a binary, root_b binary"))
    swap = F.col("a") > F.col("b")
    return met.select(*[F.when(swap, F.col(other)).otherwise(F.col(c)).alias(c) for c, other in
                        (("a", "b"), ("b", "a"), ("root_a", "root_b"), ("root_b", "root_a"))]).distinct()


def _links(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, shares, how: Sampling) -> DataFrame:
    """The pairs that are similar by their whole texts, each text read once."""
    pairs = stored(pairs, "pairs")
    involved = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
    wanted = small_side(stored(involved.join(nodes.select("digest", F.col("key").alias("first_key")), "digest"), "involved"))
    bodies = (rows.withColumn("digest", F.unhex(F.md5("text"))).join(wanted, "digest")
              .where(F.col("key").eqNullSafe(F.col("first_key")))
              .groupBy("digest").agg(F.first("text").alias("text")))
    bodies = stored(bodies, "bodies")
    left = bodies.select(F.col("digest").alias("a"), F.col("text").alias("text_a"))
    right = bodies.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))
    # Only filtered by: as a column of the result it would be computed twice, by two Python workers per task.
    similar = _similarity(shares, how)("text_a", "text_b") >= how.threshold
    return stored(pairs.join(left, "a").join(right, "b").where(similar).select(*pairs.columns), "links")


def near_copy_classes(docs: DataFrame, how: Sampling = Sampling(), key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row (key, digest, root, class_id, class_size) for every row of ``docs``.

    ``class_id`` is the least key in the class, ``digest`` the MD5 of the text, null
    taken as empty, and ``root`` the least digest that links lead to. Equal texts are
    always in one class, so all empty texts are. Texts of one to four words are one
    shingle; texts of separators only have none and match equal texts alone. Repeated rows each get a row. Rows without a key count as
    members but never name a class unless all its keys are null.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shares = spark.sparkContext.broadcast(shingle_frequencies(rows, "text", how.shingle))
    signed = stored(rows.select("key", F.unhex(F.md5("text")).alias("digest"),
                                _signatures(shares, how)("text").alias("s")), "signatures")

    nodes = stored(signed.groupBy("digest").agg(F.min("key").alias("key"), F.first("s").alias("s"))
                   .select("digest", "key", "s.weight", "s.sketch", "s.outline", "s.keys"), "nodes")
    short = nodes.select("digest", "weight", "sketch", F.col("digest").alias("root"),
                         F.posexplode("keys").alias("band", "bucket"))
    leaders = stored(_leaders(short), "leaders")
    first = connected_classes(_links(_pairs(short, leaders, how), nodes, rows, shares, how), "a", "b")

    # Two leaders leave no pair of up to three texts uncompared.
    crowded = short.select("band", "bucket", "digest").join(leaders.where("n > 3"), ["band", "bucket"], "left_semi")
    members = (crowded.join(nodes.select("digest", "weight", "outline"), "digest")
               .join(first.withColumnRenamed("node", "digest"), "digest", "left")
               .withColumn("root", F.coalesce("root", "digest")))
    across = _links(_across_classes(members, how), nodes, rows, shares, how)
    second = connected_classes(across.select("root_a", "root_b"), "root_a", "root_b")

    member = (signed.select("key", "digest").join(first.withColumnRenamed("node", "digest"), "digest", "left")
              .withColumn("near", F.coalesce("root", "digest")).drop("root")
              .join(second.withColumnRenamed("node", "near"), "near", "left")
              .select("key", "digest", F.coalesce("root", "near").alias("root")))
    classes = member.groupBy("root").agg(F.min("key").alias("class_id"), F.count("*").alias("class_size"))
    return member.join(classes, "root").select(F.col("key").alias(key), "digest", "root", "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, how: Sampling = Sampling()) -> DataFrame:
    """``docs`` with one row of each class of near copies, that with the least doc_id."""
    chosen = (near_copy_classes(docs, how).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
              .groupBy("root").agg(F.min(F.struct("doc_id", "digest")).alias("row"))
              .select(F.col("row.doc_id").alias("__id"), F.col("row.digest").alias("__kept")))
    chosen = small_side(stored(chosen, "kept"))
    marked = docs.withColumn("__digest", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__kept"))
    return marked.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "__digest"]).drop("__digest")


def run_near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_copy_classes(read_texts(spark, location, "documents")).drop("digest", "root")
