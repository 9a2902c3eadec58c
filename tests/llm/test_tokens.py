import os

import pytest

from starmart.llm.tokens import count_tokens

# Made up for the test: odd spacing, special strings, scripts and repeated rows.
TEXTS = ["", None, "Hello  World", "hello world", "  a\t\nb ", "x" * 50_000, "<|endoftext|> end <|startoftext|>", "<|ENDOFTEXT|>",
         "Ünï cödé 　 ß İ", "it's  we'll 123", "Hello  World", "\x0b\x0c", "日本語 テキスト", "a\r\n\r\nb"]


@pytest.fixture
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, tokenizer, tmp_path, name):
    path = tokenizer(name)
    if name.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        direct = lambda t: len(model.encode(t))
    else:
        from tokenizers import Tokenizer
        model = Tokenizer.from_file(path)
        direct = lambda t: len(model.encode(t, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "id int, text string, n_tokens int")
    counted = count_tokens(docs, path, str(tmp_path / "cache"))
    assert counted.columns == ["id", "text", "n_tokens"]
    assert {r.id: r.n_tokens for r in counted.collect()} == {i: direct(t or "") for i, t in enumerate(TEXTS)}


def test_only_new_texts_are_encoded_and_appended(spark, tokenizer, tmp_path):
    path, cache = tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")
    first = spark.createDataFrame([("one two",), ("one  two",), ("three",)], "text string")
    count_tokens(first, path, cache).count()
    assert spark.read.parquet(cache).count() == 2
    both = first.unionByName(spark.createDataFrame([("four",)], "text string"))
    assert count_tokens(both, path, cache).count() == 4
    assert spark.read.parquet(cache).count() == 3


def test_no_rows(spark, tokenizer, tmp_path):
    empty = spark.createDataFrame([], "text string")
    assert count_tokens(empty, tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")).count() == 0
