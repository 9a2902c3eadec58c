import random
import re

import pytest

from starmart.llm.ngram_join import Similarity, similar_components


def _direct(texts: list) -> list:
    """Component and set size of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def _made_up_texts() -> list:
    """Made up for the test: copies with few and many edits, a shared passage, odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(4))
    passage = [word() for _ in range(60)]
    texts = ["", None, " \t\n", "One two", "one  TWO", "Éa b c d e", "éa b c d e", "a\x0bb c", "x" * 100_000, "a b " * 3000]
    for length in (6, 12, 40, 150, 400):
        for _ in range(4):
            base = [word() for _ in range(length)]
            texts.append(" ".join(base))
            for _ in range(12):
                edited = list(base)
                for _ in range(rng.randint(0, max(1, length // 40))):
                    edited[rng.randrange(length)] = word()
                texts.append(" ".join(edited[rng.randint(0, 1):]))
    texts += [" ".join(passage + [word() for _ in range(rng.randint(5, 60))]) for _ in range(40)]
    return texts + texts[:30]


@pytest.mark.parametrize("block", [1 << 22, 3000])
def test_equals_comparing_all_pairs(spark, block):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "a", -1) for i, t in enumerate(texts)], "doc_id long, text string, root string, n int")
    found = similar_components(docs, Similarity(block=block))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert [(r.n_shingles, r.component_id) for r in found.orderBy("doc_id").collect()] == _direct(texts)


def test_crowd_of_copies_that_resemble_only_the_original(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base)]
    for _ in range(300):
        edited = list(base)
        for place in rng.sample(range(10, 190, 12), 4):
            edited[place] = f"e{rng.random()}"
        texts.append(" ".join(edited))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for how in (Similarity(), Similarity(block=8000)):
        assert {r.component_id for r in similar_components(docs, how).collect()} == {0}


def test_no_rows_and_null_keys(spark):
    assert similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "alone"), (None, None)]
    found = similar_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, (r.component_id for r in found.collect()))) == ["4", "4", "4", "None", "None"]
