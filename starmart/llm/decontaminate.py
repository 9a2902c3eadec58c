"""Benchmark passages in documents, found by latent semantic retrieval.

Documents and benchmark items are cut into passages and weighted by TF-IDF over the
benchmark's vocabulary; words outside it cannot make a document resemble an item. A
randomised singular value decomposition of all passages that share telling words with
an item, summed up by the cluster, gives a latent space. Passages that hold enough of an
item there are candidates, and the longest common subsequence of words plus a check of the
item's answer decide.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts, small_side, stored
from starmart.llm.words import hash_words, text_slices

STREAM = "doc_id long, positions array<int>, terms array<int>"
PASSAGES = "doc_id long, first int, positions array<int>, terms array<int>"
HITS = "doc_id long, item_id long, first_word int, similarity double, overlap double, has_answer boolean"


@dataclass(frozen=True)
class Retrieval:
    """Passage sizes in words and the thresholds of a leak.

    A candidate holds ``coverage`` of the item's own latent weight, so that one shared rare
    word is not enough. What else it holds does not matter: rare words around a common item
    would make it dissimilar.
    A leak shares at least ``overlap`` of an item's words in order, or at least
    ``paraphrase`` of them and all of its answer, the last ``answer`` words. An item of
    fewer than ``phrase`` words leaks only as a whole phrase, since a few words in order turn
    up anywhere; one or two words (fewer than ``least_words``) are no passage at all.
    """

    passage: int = 64
    stride: int = 32
    spare_rank: int = 16
    coverage: float = 0.4
    overlap: float = 0.75
    paraphrase: float = 0.6
    answer: int = 6
    phrase: int = 8
    least_words: int = 3
    block_chars: int = 100_000
    seed: int = 5


@dataclass
class Items:
    """A block of benchmark passages over its own vocabulary of word hashes."""

    vocabulary: np.ndarray
    ids: list[int]
    terms: list[np.ndarray]


def _items(rows, how: Retrieval) -> Items:
    """Passages of a block of benchmark rows; long items are cut into several."""
    texts = pa.array([r["text"] for r in rows], pa.large_string())
    hashes, bounds = hash_words(texts)
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    ids, passages = [], []
    for row, start, stop in zip(rows, bounds[:-1], bounds[1:]):
        pieces = max(1, round((stop - start) / (how.passage * 0.75))) if stop - start > how.passage else 1
        for piece in np.array_split(terms[start:stop], pieces):
            if len(piece) >= how.least_words:
                ids.append(row["item_id"])
                passages.append(piece.astype(np.int32))
    return Items(vocabulary, ids, passages)


def _streams(docs: DataFrame, items: Items) -> DataFrame:
    """Where each document holds words of the vocabulary: the only read of the texts."""
    vocabulary = items.vocabulary

    def encode(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, part in text_slices(batch.column(1)):
                hashes, bounds = hash_words(part)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                position = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
                offsets = pa.array(np.r_[0, np.cumsum(hit)][bounds], pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v[hit].astype(np.int32))) for v in (position, at)]
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(part)), *lists],
                                                 names=["doc_id", "positions", "terms"])

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, STREAM), "terms")


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, position, term) of all vocabulary words of a batch."""
    positions, terms = (batch.column(batch.schema.get_field_index(c)) for c in ("positions", "terms"))
    owner = np.repeat(np.arange(len(batch)), np.diff(positions.offsets.to_numpy()))
    return owner, positions.flatten().to_numpy(), terms.flatten().to_numpy()


def _slices(batches, rows: int = 500):
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def _summed(rows: DataFrame, partial, width: int, size: int, whole: bool = False) -> np.ndarray:
    """Sum over the cluster of the (size x width) matrix that ``partial`` gives per task.

    ``partial`` gets batches when ``whole``, and else their flat words.
    """

    def run(batches):
        total = np.zeros((size, width))
        for batch in _slices(batches):
            partial(total, batch) if whole else partial(total, *_flat(batch))
        used = np.flatnonzero(np.any(total != 0, axis=1))
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * width, pa.int32()),
                                          pa.array(total[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), values], names=["row", "cells"])

    cells = [F.sum(F.col("cells")[i]).alias(f"c{i}") for i in range(width)]
    found = rows.mapInArrow(run, "row int, cells array<double>").groupBy("row").agg(*cells).toPandas()
    matrix = np.zeros((size, width))
    matrix[found["row"].to_numpy()] = found.drop(columns="row").to_numpy()
    return matrix


def word_weights(streams: DataFrame, n_docs: int, items: Items) -> np.ndarray:
    """Inverse document frequencies over all documents; common words weigh little.

    No weight is zero, so an item that very many documents hold can still be found.
    """
    size = len(items.vocabulary)

    def frequency(total, owner, position, term):
        total[:, 0] += np.bincount(np.unique(owner * size + term) % size, minlength=size)

    df = _summed(streams, frequency, 1, size)[:, 0]
    return np.log1p(np.exp(-2) * (1 + n_docs) / (1 + df)).astype(np.float32)


def _telling_words(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """An item's rarest words: half of them, and all that few documents hold."""
    words = np.unique(terms)
    words = words[np.argsort(-idf[words], kind="stable")]
    return np.sort(words[:max(-(-len(words) // 2), np.count_nonzero(idf[words] > np.log(2)))])


def _passages(streams: DataFrame, items: Items, idf: np.ndarray, how: Retrieval) -> DataFrame:
    """Every passage that shares enough telling words with one item, and its surroundings.

    Passages overlap by half. An item asks for ``coverage`` of its telling words and for
    two at least (one, if it has no more), which any leak found later holds.
    """
    telling = [_telling_words(t, idf) for t in items.terms]
    need = np.array([min(len(t), max(2, int(how.coverage * len(t)))) or 1 for t in telling])
    item_of = np.repeat(np.arange(len(telling)), [len(t) for t in telling])
    by_term = np.argsort(np.concatenate(telling), kind="stable")
    item_of, term_of = item_of[by_term], np.concatenate(telling)[by_term]
    begin = np.searchsorted(term_of, np.arange(len(idf) + 1))
    many = len(telling)

    def block(batches):
        for batch in _slices(batches):
            owner, position, term = _flat(batch)
            known = np.flatnonzero(np.diff(begin)[term] > 0)
            window = owner[known] * (1 << 24) + position[known] // how.stride
            counts = np.diff(begin)[term[known]]
            offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            item = item_of[np.repeat(begin[term[known]], counts) + offset]
            window = np.repeat(window, counts)
            pairs, shared = np.unique(np.concatenate([window * many + item, (window - 1) * many + item]), return_counts=True)
            chosen = np.unique(pairs[shared >= need[pairs % many]] // many)
            bounds = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(batch)))]
            rows = []
            for key in chosen.tolist():
                # The window before a document's first belongs to the previous owner's numbers.
                doc, first = divmod(key + 1, 1 << 24)
                first = (first - 1) * how.stride
                part = slice(bounds[doc], bounds[doc + 1])
                lo, hi = np.searchsorted(position[part], [first - how.stride, first + how.passage + how.stride])
                rows.append((batch.column(0)[doc].as_py(), first, position[part][lo:hi], term[part][lo:hi]))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "first", "positions", "terms"])

    return stored(streams.mapInArrow(block, PASSAGES), "passages")


def _embed(batch: pa.RecordBatch, idf: np.ndarray, basis: np.ndarray, how: Retrieval):
    """Per row of ``batch``, the weighted sum of its passage's rows of ``basis``; and the words."""
    owner, position, term = _flat(batch)
    at = position - batch.column(1).to_numpy()[owner]
    inside = (at >= 0) & (at < how.passage)
    owner, term = owner[inside], term[inside]
    rows = np.zeros((len(batch), basis.shape[1]), np.float32)
    if len(owner):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        rows[owner[starts]] = np.add.reduceat(basis[term] * idf[term, None], starts)
    return rows, owner, term


def latent_space(passages: DataFrame, items: Items, idf: np.ndarray, how: Retrieval) -> np.ndarray:
    """The leading right singular vectors of the passages and, with more weight, the items.

    The range of A'A is sampled with random vectors (A: passages by terms), made
    orthonormal, and rotated to singular vectors by the small matrix (AQ)'(AQ). Only
    matrices of the vocabulary's size reach the driver. The items' weight, equal for items
    of rare and of common words, makes the space hold their own words and not just what
    most passages have in common.
    """
    size = len(items.vocabulary)
    width = min(len(items.ids) + how.spare_rank, size)
    random = np.random.default_rng(how.seed).normal(size=(size, width)).astype(np.float32)

    def spread(total, batch):
        rows, owner, term = _embed(batch, idf, random, how)
        order = np.argsort(term, kind="stable")
        if len(order):
            starts = np.flatnonzero(np.r_[True, np.diff(term[order]) != 0])
            total[term[order][starts]] += np.add.reduceat(rows[owner[order]] * idf[term[order], None], starts)

    sampled = _summed(passages, spread, width, size, whole=True)
    norms = np.array([np.square(idf[t]).sum() for t in items.terms])
    weights = 10 * max(1, passages.count()) / len(items.ids) * norms.max() / norms
    for terms, weight in zip(items.terms, weights):
        np.add.at(sampled, terms, weight * idf[terms, None] * (idf[terms] @ random[terms]))
    basis = np.linalg.qr(sampled)[0].astype(np.float32)

    def gram(total, batch):
        rows = _embed(batch, idf, basis, how)[0]
        total += rows.T @ rows

    square = _summed(passages, gram, basis.shape[1], basis.shape[1], whole=True)
    rows = np.stack([idf[t] @ basis[t] for t in items.terms])
    values, vectors = np.linalg.eigh(square + (weights[:, None] * rows).T @ rows)
    return basis @ vectors[:, np.argsort(-values)[:len(items.ids) + how.spare_rank // 2]].astype(np.float32)


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, one big-integer step per word of ``right``."""
    where: dict[int, int] = {}
    for i, term in enumerate(left.tolist()):
        where[term] = where.get(term, 0) | 1 << i
    full = (1 << len(left)) - 1
    row = full
    for term in right.tolist():
        match = where.get(term, 0)
        if match:
            row = ((row + (row & match)) | (row & ~match)) & full
    return len(left) - row.bit_count()


def _search(passages: DataFrame, items: Items, idf: np.ndarray, space: np.ndarray, how: Retrieval) -> DataFrame:
    unit = lambda m: m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)
    queries = np.stack([idf[t] @ space[t] for t in items.terms]).astype(np.float32)
    weight = np.maximum(np.linalg.norm(queries, axis=1), 1e-9)
    queries = unit(queries)

    def verify(item: np.ndarray, position: np.ndarray, term: np.ndarray, first: int):
        """Best share of the item's words, in order, in a stretch little longer than the item."""
        length = len(item)
        if length < how.phrase:
            words = np.full(max(length, position[-1] - position[0] + 1), -1)
            words[position - position[0]] = term
            together = bool((np.lib.stride_tricks.sliding_window_view(words, length) == item).all(1).any())
            return float(together), together
        best = (0.0, False)
        step = max(4, length // 8)
        for start in range(first - how.stride, first + how.passage, step):
            a, b = np.searchsorted(position, [start, start + length + 2 * step])
            if b - a >= how.paraphrase * length:
                share = common_subsequence(item, term[a:b]) / length
                answer = item[-how.answer:]
                best = max(best, (share, common_subsequence(answer, term[a:b]) == len(answer)))
        return best

    def run(batches):
        for batch in _slices(batches):
            rows = _embed(batch, idf, space, how)[0]
            inner = rows @ queries.T
            near = inner / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
            hits = []
            for p, q in zip(*np.nonzero(inner >= how.coverage * weight)):
                position, term = (batch.column(c)[p].values.to_numpy() for c in (2, 3))
                first = batch.column(1)[p].as_py()
                share, answer = verify(items.terms[q], position, term, first)
                if share >= how.overlap or (share >= how.paraphrase and answer):
                    hits.append((batch.column(0)[p].as_py(), items.ids[q], max(0, first), float(near[p, q]), share, answer))
            columns = list(zip(*hits)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=[c.split()[0] for c in HITS.split(", ")])

    found = passages.mapInArrow(run, HITS)
    best = F.max(F.struct("overlap", "similarity", "first_word", "has_answer")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", *[f"best.{c}" for c in ("first_word", "similarity", "overlap", "has_answer")])


def find_leaks(docs: DataFrame, benchmark: DataFrame, how: Retrieval = Retrieval()) -> DataFrame:
    """Benchmark items in documents: one row per document and item that leaked into it.

    ``docs`` holds doc_id and text, ``benchmark`` item_id and text. ``overlap`` is the
    share of the item's words found in order, ``similarity`` the latent cosine and
    ``first_word`` where the passage begins. Null and empty texts match nothing, as do
    items of fewer than ``least_words`` words. A large benchmark is searched in blocks
    of ``block_chars`` characters, each against all documents.
    """
    spark = docs.sparkSession
    rows = stored(benchmark.where("text is not null").select("item_id", "text"), "benchmark")
    blocks = max(1, -(-int(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // how.block_chars))
    n_docs, found = docs.count(), []
    for block in range(blocks):
        items = _items(rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect(), how)
        if items.ids:
            streams = _streams(docs, items)
            idf = word_weights(streams, n_docs, items)
            passages = _passages(streams, items, idf, how)
            space = latent_space(passages, items, idf, how)
            found.append(stored(_search(passages, items, idf, space, how), "leaks"))
    # Local rows in the union would start Python workers of another kind, which stay in memory.
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], HITS)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, how: Retrieval = Retrieval()) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = small_side(stored(find_leaks(docs, benchmark, how).select(F.col("doc_id").alias("__id")).distinct(), "leaked"))
    return docs.join(leaked, F.col("doc_id") == F.col("__id"), "left_anti")


def run_benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_texts(spark, location, "documents"), read_texts(spark, location, "benchmark"))
