"""Tokens of two tokenizers aligned over the same bytes, and how often their ids end together.

Wherever a token of each tokenizer ends at the same byte, a group closes. Short texts are
aligned word by word, each distinct word once; their links are stored, so that no text is
encoded again once the whole corpus is counted. Very long texts are dealt over tasks in byte
ranges: a range yields an open prefix, which ends at its first common end, closed groups, and
an open suffix. Such fragments compose associatively, so a tree of small merges gives the
groups of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from bisect import bisect_left, bisect_right
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts, stored
from starmart.llm.words import text_slices

# A task forgets its words beyond either; words of scripts without spaces are whole lines.
KNOWN_WORDS = 3 << 17
KNOWN_LETTERS = 1 << 25  # of words and their groups
SLICE = 1 << 19  # bytes of text handled at once: splitting them takes many times their size
BROADCAST_PAIRS = 1 << 20
SCORED_ROWS = 128  # texts whose links are looked up at once
# Neither tokenizer joins what stands before a lone space with what follows it.
_CUT = re.compile(r"(?<=\S) (?=\S)")

ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
SCORES = "n_best long, count_sum long, rare array<long>"
FRAGMENT = ("id long, place long, faithful boolean, n_a long, n_b long, links array<long>, closes boolean, "
            "first_a string, first_b string, closed string, last_a string, last_b string")
GROUPS = FRAGMENT.split("links array<long>, ")[1]


def _byte_letters() -> dict:
    """Character that stands for each byte in a byte-level vocabulary, to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Pair:
    """Both tokenizers; their tokens' bytes are looked up by id."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.byte_model = Tokenizer.from_file(byte_path)
        self.byte_model.encode_special_tokens = True
        self.byte_model.no_truncation()
        self.byte_model.no_padding()
        letters = _byte_letters()
        with open(byte_path, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes_a[i] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()
        self.piece_model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self.piece_model.id_to_piece(i) for i in range(self.piece_model.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                        for p in pieces]

    def encode(self, texts: list[str]) -> tuple[list, list, list]:
        """Ids of both for a space and each text, and whether both give back its very bytes."""
        spaced = [" " + t for t in texts]
        a = [e.ids for e in self.byte_model.encode_batch_fast(spaced, add_special_tokens=False)]
        b = self.piece_model.encode(texts, num_threads=1)
        joined = lambda ids, table: b"".join(map(table.__getitem__, ids))
        faithful = [bool(t) and joined(i, self.bytes_a) == joined(j, self.bytes_b) == s.encode()
                    for t, s, i, j in zip(texts, spaced, a, b)]
        return a, b, faithful


@lru_cache(maxsize=2)
def _pair(byte_path: str, piece_path: str) -> Pair:
    return Pair(byte_path, piece_path)


def _ends(ids: list, table: list) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one row, and the byte each ends at."""
    flat = list(chain.from_iterable(ids))
    return np.array(flat, np.int64), np.cumsum([len(table[i]) for i in flat], dtype=np.int64)


class Words:
    """Alignments of distinct words, kept between batches: groups as text, and linked id pairs."""

    def __init__(self, pair: Pair):
        self.pair = pair
        self.forget()

    def forget(self) -> None:
        self.code, self.groups, self.letters = {}, [], 0
        # Tokens of each kind, links, first link, whether usable, whether empty or with outer white space.
        self.facts = np.empty((0, 6), np.int32)
        self.links = np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        new = list(set(words).difference(self.code))
        if not new:
            return
        a, b, faithful = self.pair.encode(new)
        a = [ids if ok else [] for ids, ok in zip(a, faithful)]
        b = [ids if ok else [] for ids, ok in zip(b, faithful)]
        ids_a, ends_a = _ends(a, self.pair.bytes_a)
        ids_b, ends_b = _ends(b, self.pair.bytes_b)
        common, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        texts = group_texts(ids_a, ids_b, last_a, last_b)
        word_ends = np.r_[0, np.searchsorted(last_a, np.cumsum([len(ids) for ids in a]))]
        n_a, n_b = [len(ids) for ids in a], [len(ids) for ids in b]
        first = len(self.links) + word_ends[:-1]
        outer = [w != w.strip() or not w for w in new]
        facts = np.stack([n_a, n_b, np.diff(word_ends), first, faithful, outer], axis=1)
        self.facts = np.concatenate([self.facts, facts.astype(np.int32)])
        self.links = np.concatenate([self.links, ids_a[last_a] << 32 | ids_b[last_b]])
        self.groups += ["".join(texts[i:j]) for i, j in zip(word_ends, word_ends[1:])]
        self.letters += sum(map(len, chain(new, texts)))
        for word in new:
            self.code[word] = len(self.code)

    def codes(self, texts: list[str]) -> list[np.ndarray]:
        """Codes of the words of each text."""
        if len(self.code) > KNOWN_WORDS or self.letters > KNOWN_LETTERS:
            self.forget()
        split = [t.split(" ") for t in texts]
        self.learn(list(chain.from_iterable(split)))
        coded = lambda words: np.fromiter(map(self.code.__getitem__, words), np.int64, len(words))
        codes = [coded(words) for words in split]
        for i, own in enumerate(codes):
            if self.facts[own, 5].any():  # some spaces stand beside others, where tokens may join them
                words = _CUT.split(texts[i])
                self.learn(words)
                codes[i] = coded(words)
        return codes

    def links_of(self, codes: np.ndarray) -> np.ndarray:
        """Linked id pairs of the words in order."""
        n, first = self.facts[codes, 2], self.facts[codes, 3]
        return self.links[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)]


def group_texts(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
    """``a1,a2|b1;`` of every group, given where each group's last tokens are."""
    a, b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
    stops_a, stops_b = [0, *(last_a + 1).tolist()], [0, *(last_b + 1).tolist()]
    return [f"{','.join(a[i:j])}|{','.join(b[k:m])};"
            for i, j, k, m in zip(stops_a, stops_a[1:], stops_b, stops_b[1:])]


@lru_cache(maxsize=2)
def _words(byte_path: str, piece_path: str) -> Words:
    return Words(_pair(byte_path, piece_path))


def _align(paths: tuple):
    """Map function over (key columns, text): what ``ALIGNED`` lists for every text.

    A text that is empty or not given back byte for byte has no tokens.
    """

    def align(batches):
        words, nothing = _words(*paths), np.empty(0, np.int64)
        for batch in batches:
            for first, part in text_slices(batch.column(batch.num_columns - 1), SLICE):
                texts = [c if words.facts[c, 4].all() else nothing for c in words.codes(part.to_pylist())]
                codes, bounds = np.concatenate(texts), np.cumsum([0] + [len(c) for c in texts])
                sums = [_sums(words.facts[codes, i], bounds) for i in range(3)]
                groups = ("".join(map(words.groups.__getitem__, c.tolist())) for c in texts)
                digests = [hashlib.sha256(g[:-1].encode()).hexdigest() if g else "" for g in groups]
                links = _lists(np.cumsum(np.r_[0, sums[2]]), words.links_of(codes))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(part)) for c in batch.columns[:-1]), *map(pa.array, sums), pa.array(digests, pa.string()), links],
                    names=[*batch.schema.names[:-1], *(c.split()[0] for c in ALIGNED.split(", "))])

    return align


def _sums(amounts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``amounts`` between neighbouring bounds, which may be empty."""
    return np.diff(np.r_[0, np.cumsum(amounts, dtype=np.int64)][bounds])


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


def _score(links: np.ndarray, table: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count of each link, whether it is its second id's highest, and whether the table lacks it."""
    known, counts, best = table
    if not len(known):
        return np.zeros(len(links), np.int64), np.zeros(len(links), bool), np.ones(len(links), bool)
    place = np.minimum(np.searchsorted(known, links), len(known) - 1)
    lacking = known[place] != links
    return np.where(lacking, 0, counts[place]), best[place] & ~lacking, lacking


def _score_lists(table):
    """Map function over (other columns, links): the other columns, and what ``SCORES`` lists for the links."""

    def score(batches):
        for batch in batches:
            for first in range(0, len(batch), SCORED_ROWS):
                part = batch.slice(first, SCORED_ROWS)
                lists = part.column(part.num_columns - 1)
                links, bounds = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()])
                counts, best, lacking = _score(links, table.value)
                rare = _lists(np.cumsum(np.r_[0, _sums(lacking, bounds)]), links[lacking])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(_sums(best, bounds)), pa.array(_sums(counts, bounds)), rare],
                    names=[*part.schema.names[:-1], *(c.split()[0] for c in SCORES.split(", "))])

    return score


# --- Very long texts ------------------------------------------------------------------

def byte_ranges(text: str, size: int):
    """(place, words around the range, bytes before it, its bytes) of ranges of about ``size`` characters.

    A range may begin and end within a word, which then belongs to both neighbours' texts. A
    word longer than ``size`` is not divided, so that no word is encoded over and over.
    """
    cuts = [-1, *(m.start() for m in _CUT.finditer(text)), len(text)]
    start, place = 0, 0
    while start < len(text):
        stop = min(start + size, len(text))
        after = bisect_left(cuts, stop)
        if cuts[after] - cuts[after - 1] > size:
            stop = cuts[after]
        low = cuts[bisect_right(cuts, start) - 1] if start else -1
        lead = text[low:start] if low >= 0 else " " * (start > 0) + text[:start]
        yield place, text[low + 1:cuts[after]], len(lead.encode()), len(text[start:stop].encode()) + (start == 0)
        start, place = stop, place + 1


def fragment(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray) -> tuple:
    """(closes, prefix a, prefix b, closed groups, suffix a, suffix b) of tokens in a row.

    Without a common end all tokens are an open prefix.
    """
    text = lambda ids: ",".join(map(str, ids.tolist()))
    _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    if not len(last_a):
        return False, text(ids_a), text(ids_b), "", "", ""
    i, j, k, m = last_a[0] + 1, last_b[0] + 1, last_a[-1] + 1, last_b[-1] + 1
    closed = group_texts(ids_a[i:k], ids_b[j:m], last_a[1:] - i, last_b[1:] - j)
    return True, text(ids_a[:i]), text(ids_b[:j]), "".join(closed), text(ids_a[k:]), text(ids_b[m:])


def compose(left: tuple, right: tuple) -> tuple:
    """The fragment of two neighbours; associative."""
    join = lambda x, y: f"{x},{y}" if x and y else x or y
    if not left[0]:
        return right[0], join(left[1], right[1]), join(left[2], right[2]), *right[3:]
    a, b = join(left[4], right[1]), join(left[5], right[2])
    if not right[0]:
        return *left[:4], a, b
    return *left[:3], f"{left[3]}{a}|{b};{right[3]}", *right[4:]


def _fragments(paths: tuple):
    """Map function over byte ranges: the fragment and links of each."""

    def align(batches):
        pair = _pair(*paths)
        kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
        columns = [(name, kinds[kind]) for name, kind in map(str.split, FRAGMENT.split(", "))]
        for batch in (b for b in batches if len(b)):
            found = []
            for row in batch.to_pylist():
                a, b, faithful = pair.encode([row["text"]])
                (ids_a, ends_a), (ids_b, ends_b) = _ends(a, pair.bytes_a), _ends(b, pair.bytes_b)
                low, high = row["before"], row["before"] + row["inside"]
                in_a, in_b = (ends_a > low) & (ends_a <= high), (ends_b > low) & (ends_b <= high)
                ids_a, ends_a, ids_b, ends_b = ids_a[in_a], ends_a[in_a], ids_b[in_b], ends_b[in_b]
                _, i, j = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
                found.append((row["id"], row["place"], faithful[0], len(ids_a), len(ids_b), ids_a[i] << 32 | ids_b[j],
                              *fragment(ids_a, ends_a, ids_b, ends_b)))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*found), columns)],
                                             names=[name for name, _ in columns])

    return align


def _ranges(texts: DataFrame, size: int) -> DataFrame:
    """Byte ranges of (id, text), dealt over all tasks."""

    @F.arrow_udf("array<struct<place: long, text: string, before: long, inside: long>>")
    def cut(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("place", pa.int64()), ("text", pa.string()), ("before", pa.int64()), ("inside", pa.int64())]))
        return pa.array([[dict(zip(("place", "text", "before", "inside"), r)) for r in byte_ranges(t, size)]
                         for t in texts.to_pylist()], kind)

    return texts.select("id", F.explode(cut("text")).alias("r")).select("id", "r.*").repartition("id", "place")


def _composed(fragments: DataFrame, fan: int = 16) -> DataFrame:
    """(id, groups_sha256), merging ``fan`` neighbours at a time until one fragment is left."""
    names = [c.split()[0] for c in GROUPS.split(", ")]

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        whole = reduce(compose, rows[names].itertuples(index=False, name=None))
        return pd.DataFrame([(rows["id"].iloc[0], rows["place"].iloc[0] // fan, *whole)], columns=["id", "place", *names])

    rows = fragments.select("id", "place", *names)
    left = (rows.agg(F.max("place")).first()[0] or 0) + 1
    while left > 1:
        rows = stored(rows.groupBy("id", F.floor(F.col("place") / fan)).applyInPandas(merge, f"id long, place long, {GROUPS}"), "composed")
        left = -(-left // fan)
    # A text's ends are common ends, so that no suffix stays open.
    groups = F.concat("first_a", F.lit("|"), "first_b", F.regexp_replace(F.concat(F.lit(";"), "closed"), ";$", ""))
    return rows.select("id", F.sha2(groups, 256).alias("groups_sha256"))


# --- The whole table ------------------------------------------------------------------

def _pair_counts(links: DataFrame) -> DataFrame:
    """(link, n, best) of every linked pair of ids; ``best``: none of its second id's is more frequent."""
    counts = stored(links.groupBy("link").agg(F.count("*").alias("n")).withColumn("second", F.col("link").bitwiseAND((1 << 32) - 1)), "links")
    highest = counts.groupBy("second").agg(F.max("n").alias("highest"))
    return stored(counts.join(highest, "second").select("link", "n", (F.col("n") == F.col("highest")).alias("best")), "pairs")


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, key: str = "doc_id", text: str = "text",
                 long_text: int = 1 << 16, known_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """One row for every row of ``docs``: its key, tokens of both kinds, groups, links and a digest of the groups.

    A link is a token of each kind ending at the same byte; its count is how often the corpus
    links its two ids. ``n_best`` links have the highest count of their second id, and
    ``count_sum`` adds the counts. Texts that are null, empty, or not given back byte for byte
    by both tokenizers have zeros and an empty digest. Repeated rows each count and get a row.
    Texts of more than ``long_text`` characters are dealt over tasks. The ``known_pairs`` most
    frequent pairs are sent to all tasks; links of others are joined with their counts.
    """
    spark, paths = docs.sparkSession, (byte_path, piece_path)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= long_text)
    long = stored(rows.where(F.length("text") > long_text).withColumn("id", F.monotonically_increasing_id()), "long-texts")
    parts = stored(_ranges(long, long_text).mapInArrow(_fragments(paths), FRAGMENT), "fragments")
    parts = parts.join(parts.where("not faithful").select("id").distinct(), "id", "left_anti")

    key_type = f"key {docs.schema[key].dataType.simpleString()}"
    aligned = stored(short.mapInArrow(_align(paths), f"{key_type}, {ALIGNED}"), "aligned-texts")
    pairs = _pair_counts(aligned.select(F.explode("links").alias("link")).unionByName(parts.select(F.explode("links").alias("link"))))
    frequent = pairs.orderBy(F.desc("n"), "link").limit(known_pairs).toPandas().sort_values("link")
    table = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy(t) for c, t in (("link", np.int64), ("n", np.int64), ("best", bool))))

    found = (aligned.mapInArrow(_score_lists(table), f"{key_type}, {ALIGNED.removesuffix(', links array<long>')}, {SCORES}")
             .withColumn("n_links", F.col("n_groups")))
    sums = parts.groupBy("id").agg(F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"), F.sum(F.size("links")).alias("n_groups"))
    scores = (parts.select("id", F.explode("links").alias("link")).groupBy("id", "link").agg(F.count("*").alias("times")).join(pairs, "link")
              .groupBy("id").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                 F.sum(F.col("n") * F.col("times")).alias("count_sum")))
    of_long = long.select("key", "id").join(sums, "id", "left").join(scores, "id", "left").join(_composed(parts), "id", "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    found = found.unionByName(of_long.select(
        "key", zero("n_a"), zero("n_b"), zero("n_groups"), F.coalesce("n_groups", F.lit(0)).cast("long").alias("n_links"),
        zero("n_best"), zero("count_sum"), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
        F.array().cast("array<long>").alias("rare")))

    if len(frequent) == known_pairs:
        found = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
        more = (found.select("row", F.explode("rare").alias("link")).groupBy("row", "link").agg(F.count("*").alias("times"))
                .join(pairs, "link").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                                        F.sum(F.col("n") * F.col("times")).alias("more_sum")))
        found = (found.join(more, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
                 .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))))
    return found.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def run_token_alignment(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of byte-level and piece tokens in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_texts(spark, location, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
