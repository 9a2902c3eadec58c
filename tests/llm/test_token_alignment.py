import hashlib
import os
import random
import tracemalloc
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import token_alignment
from starmart.llm.token_alignment import align_tokens, compose, fragment


@pytest.fixture
def paths():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _direct(texts: list, paths: list) -> list:
    """Whole texts encoded at once, tokens compared by the bytes that the libraries report."""
    import sentencepiece
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    plain = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters = {c: b for b, c in plain.items()}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    piece = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        spaced = (" " + (text or "")).encode()
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = two.encode(text or "")
        bytes_a = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [piece(two.id_to_piece(i)) for i in b]
        if not text or b"".join(bytes_a) != spaced or b"".join(bytes_b) != spaced:
            found.append(None)
            continue
        ends_a = dict(zip(np.cumsum([len(t) for t in bytes_a]).tolist(), range(len(a))))
        ends_b = dict(zip(np.cumsum([len(t) for t in bytes_b]).tolist(), range(len(b))))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            k, m = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, second), n in counts.items():
        best[second] = max(n, best.get(second, 0))
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]),
             hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for f in found]


# Made up for the test: odd spacing, special strings, scripts and repeated rows.
TEXTS = ["", None, " ", "  ", "a", "Hello  World", " lead and trail ", "tab\t and\n line\n\n ends", "<|endoftext|> and </s> <unk> <0x41>",
         "Ünï cödé 　 ß İ", "it's  we'll 123 4567", "日本語 テキスト。 長い", "▁ is no space", "a ▁b c", "\x00 \x1c \x85x", "emoji 👩‍👩‍👧 here",
         "é combining ́ mark", "Hello  World", "x" * 3000, "the cat sat " * 400, "don't stop, he said. " * 50]


@pytest.mark.parametrize("long_text, known_pairs", [(1 << 16, 1 << 20), (40, 1 << 20), (200, 20), (7, 3)])
def test_equals_encoding_whole_texts(spark, paths, long_text, known_pairs):
    rng = random.Random(3)
    texts = TEXTS + [" ".join("".join(rng.choices("aeinrst,.\n", k=rng.randint(1, 9))) for _ in range(80)) for _ in range(15)]
    docs = spark.createDataFrame([(i, 5, t) for i, t in enumerate(texts)], "doc_id long, n_a int, text string").repartition(3)
    found = align_tokens(docs, *paths, long_text=long_text, known_pairs=known_pairs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == _direct(texts, paths)


def test_texts_are_not_encoded_again_for_the_scores(spark, paths, tmp_path):
    spark.createDataFrame([(i, f"text {i} of the shop") for i in range(9)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    found = align_tokens(docs, *paths)
    assert found.count() == 9 and not set(found.inputFiles()) & set(docs.inputFiles())


def test_a_task_holds_little_beside_its_texts(paths):
    batch = pa.record_batch({"key": list(range(1000)), "text": ["the cat sat on a mat " * 200] * 1000})
    align = token_alignment._align(tuple(paths))
    tracemalloc.start()
    rows = sum(map(len, align([batch])))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == 1000 and most < 40 << 20


def test_long_words_are_forgotten_before_there_are_many(paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_LETTERS", 100_000)
    rng, words = random.Random(5), token_alignment.Words(token_alignment.Pair(*paths))
    for _ in range(60):  # made up for the test: lines without a space
        words.codes(["".join(rng.choices("aeinrst", k=5000))])
    assert sum(map(len, words.code)) < 100_000


def test_no_rows(spark, paths):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_fragments_compose_in_any_order():
    rng = random.Random(4)
    ends = lambda: np.array(sorted({*rng.sample(range(1, 300), 60), 300}))
    for _ in range(50):
        a, b = ends(), ends()
        cuts = [0, *sorted(rng.sample(range(1, 300), 9)), 300]
        parts = [fragment(np.flatnonzero((a > i) & (a <= j)), a[(a > i) & (a <= j)], np.flatnonzero((b > i) & (b <= j)), b[(b > i) & (b <= j)])
                 for i, j in zip(cuts, cuts[1:])]
        whole = fragment(np.arange(len(a)), a, np.arange(len(b)), b)
        assert reduce(compose, parts) == whole
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [compose(*parts[i:i + 2])]
        assert parts == [whole]
