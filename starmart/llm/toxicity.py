"""Toxicity scores from the compressed lengths of word windows.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. Each
word of a text is a window that is compressed with both. A window that gets shorter
with the toxic dictionary is evidence; a calibrated logistic model turns a text's
counts of such windows into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts
from starmart.llm.words import hash_words, text_slices

# Both dictionaries begin with this marker and so does every window: its match pays
# the fixed cost of a frame on both sides, so that even a short match shows.
MARKER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
# zstandard looks for no match in the last bytes of its input.
PADDING = b"########"
GAINS = (2, 3, 4, 5, 7)
STEM = 5
WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def _spelled(word: bytes) -> bytes:
    """A word as windows and dictionaries hold it: short ones repeat, as matches have a least length."""
    return word if len(word) >= STEM - 1 else b"-".join([word] * (STEM - 1))


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    """Compressor with a dictionary of ``words``, the most telling one first."""
    content = MARKER + b" " + b" ".join(_spelled(w.encode()) for w in reversed(words)) + b" "
    settings = zstandard.ZstdCompressionParameters(
        window_log=14, chain_log=14, hash_log=12, search_log=5, min_match=5, target_length=16,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@dataclass
class ToxicityModel:
    """Dictionary words of both kinds and the calibrated weights of the gain counts."""

    toxic: list[str]
    ordinary: list[str]
    weights: np.ndarray
    max_known: int = 200_000
    _pair: tuple | None = field(default=None, repr=False)
    _known: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_pair": None, "_known": {}}

    def gain(self, word: bytes) -> int:
        """Bytes the toxic dictionary saves over the ordinary one on this window."""
        if self._pair is None:
            self._pair = _compressor(self.ordinary), _compressor(self.toxic)
        window = MARKER + b" " + _spelled(word) + b" " + PADDING
        ordinary, toxic = self._pair
        return len(ordinary.compress(window)) - len(toxic.compress(window))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text, logarithms of the number of windows that gain at least so much."""
        hashes, bounds, words = hash_words(texts, with_words=True)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > self.max_known:
            self._known.clear()
        known, gains = self._known, np.zeros(len(distinct), np.int64)
        for i, (key, at) in enumerate(zip(distinct.tolist(), first.tolist())):
            found = known.get(key)
            if found is None:
                found = known[key] = self.gain(words(at))
            gains[i] = found
        gains = gains[place]
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        counts = [np.bincount(owner[gains >= least], minlength=len(texts)) for least in GAINS]
        return np.log1p(np.stack([*counts, np.diff(bounds)], 1))

    def score(self, texts: pa.Array) -> np.ndarray:
        found = [np.empty(0)]
        for _, part in text_slices(texts):
            found.append(_logistic(self.features(part), self.weights))
        return np.concatenate(found)


def _logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Logistic weights, intercept first, by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def _without_copies(texts: list[str]) -> list[str]:
    """The texts less those whose long words were mostly seen before.

    A page copied a hundred times would make its own rare words look telling.
    """
    seen, kept = set(), []
    for text in texts:
        own = {w for w in WORD.findall(text.lower()) if len(w) > 7}
        if not own or len(own & seen) < 0.5 * len(own):
            kept.append(text)
        seen |= own
    return kept


def _dictionary_words(toxic: list[str], ordinary: list[str], size: int) -> tuple[list[str], list[str]]:
    """Words for both dictionaries.

    A word is toxic material when texts of that class hold words with its first
    letters far more often than ordinary texts do; the rest of the ordinary texts'
    frequent words make the other dictionary.
    """
    stems, words = [Counter(), Counter()], [Counter(), Counter()]
    for kind, texts in enumerate((ordinary, toxic)):
        for text in texts:
            own = set(WORD.findall(text.lower()))
            words[kind].update(own)
            stems[kind].update({w[:STEM - 1] for w in own})
    n0, n1 = len(ordinary) + 1, len(toxic) + 1
    telling = {}
    for stem, count in stems[1].items():
        p1, p0 = (count + 0.5) / n1, (stems[0][stem] + 0.5) / n0
        surprise = (p1 - p0) / np.sqrt(p1 * (1 - min(p1, 0.99)) / n1 + p0 * (1 - min(p0, 0.99)) / n0)
        if p1 > 8 * p0 and surprise > 3 and count > 2:
            telling[stem] = count * np.log(p1 / p0)
    chosen = sorted((w for w in words[1] if w[:STEM - 1] in telling),
                    key=lambda w: (-telling[w[:STEM - 1]], -words[1][w], w))[:size]
    frequent = [w for w, _ in words[0].most_common(2 * size) if w[:STEM - 1] not in telling][:size]
    return chosen, frequent


def fit_model(texts: list[str], toxic: list[bool], size: int = 600) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and calibrate on all.

    Texts without any toxic example give a model that scores everything near 0.
    """
    kinds = [[t for t, y in zip(texts, toxic) if bool(y) == kind] for kind in (False, True)]
    ordinary, harmful = (_without_copies(k)[:max(1, len(k) * 2 // 3)] for k in kinds)
    chosen, frequent = _dictionary_words(harmful, ordinary, size)
    model = ToxicityModel(chosen, frequent, np.zeros(len(GAINS) + 2))
    if not texts:
        model.weights[0] = -5
        return model
    x = np.concatenate([model.features(part) for _, part in text_slices(pa.array(texts, pa.large_string()))])
    model.weights = _calibrate(x, np.array(toxic, float))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, max_texts: int = 2000,
                    max_chars: int = 12_000_000) -> tuple[list[str], list[bool]]:
    """Up to ``max_texts`` texts and ``max_chars`` characters of each class, chosen by hash.

    ``labels`` holds doc_id and toxic. This bounds what the driver holds. A text longer than
    a twelfth of ``max_chars`` does not teach, as it would displace the others of its class.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [labels.where(F.col("toxic") == kind).select("doc_id", "toxic").distinct().orderBy(*order).limit(max_texts)
              for kind in (0, 1)]
    rows = docs.select("doc_id", "text").where(F.length("text") <= max_chars // 12).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")  # 2 * max_texts rows at most
    so_far = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy(*order, "text"))
    found = rows.withColumn("chars", so_far).where(F.col("chars") <= max_chars).orderBy("toxic", *order, "text").collect()
    return [r.text for r in found], [bool(r.toxic) for r in found]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """All rows of ``docs`` with a score from 0 to 1 of each whole text.

    Null and empty texts get the score of a text without evidence. A column already
    named ``into`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return docs.withColumn(into, score(F.col(text)))


def held_out(doc_id) -> F.Column:
    """A fifth of the documents, by checksum of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def trained_on(spark: SparkSession, location: str) -> ToxicityModel:
    """A model fitted on the labelled documents of ``location`` that are not held out."""
    docs, labels = (read_texts(spark, location, t) for t in ("documents", "labels"))
    return fit_model(*labelled_sample(docs, labels.where(~held_out("doc_id"))))


def run_toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, with the held-out rows marked."""
    docs = read_texts(spark, location, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, trained_on(spark, location))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
