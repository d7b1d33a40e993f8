import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vellum.llm import tokens
from vellum.llm.prefix_bpe import PieceCounter, WordEncoder

# Texts made up for these tests.
ODD = [
    "", " ", "  a  b ", "Hello World", "it's we'll I'M", "a\nb\n\nc", "tab\tand\x1cseparator\x85next　wide", "ΌΣΟΣ Σ", "İstanbul",
    "é é ﬁ ½", "<|endoftext|>", "x<|startoftext|>y <|ENDOFTEXT|>", "<s> </s> <unk> <0x0A>", "▁ ▁▁x", "日本語 🎉👩‍👩‍👧 ok", "12345 67.8%",
    "a\0b", "thethethethe" * 300, "aaaa" * 500, "word" + " " * 50 + "word",
]


def texts():
    rng = random.Random(4)
    alphabet = "aaeeiinnttss  ththe ingéß'.,!\n0123ΣσüÑ🎉</w>"
    return ODD + ["".join(rng.choices(alphabet, k=rng.randrange(1, 120))) for _ in range(1500)]


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def words(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_counts_match_the_library(pieces):
    counter, library = PieceCounter(pieces), sentencepiece.SentencePieceProcessor(model_file=pieces)
    for text in texts():
        assert counter.count(text) == len(library.encode(text)), repr(text)


def test_every_prefix_has_its_count(pieces):
    counter, library = PieceCounter(pieces), sentencepiece.SentencePieceProcessor(model_file=pieces)
    for text in texts()[: len(ODD) + 60]:
        counts = [len(library.encode(text[:i])) for i in range(len(text) + 1)] if len(text) < 200 else []
        for budget in (0, 1, 3, 7) if counts else ():
            assert counter.longest_prefix(text, budget) == max(i for i, n in enumerate(counts) if n <= budget), (text, budget)


def test_ids_and_text_match_the_library(words):
    encoder, library = WordEncoder(words), Tokenizer.from_file(words)
    for text in texts():
        expected = library.encode(text, add_special_tokens=False).ids
        got = encoder.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == expected, repr(text)
        assert encoder.decode(got) == library.decode(expected, skip_special_tokens=False)


def test_columns_over_null_and_repeated_rows(spark, pieces, words):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "three")], "id long, text string")
    rows = df.select(
        tokens.token_counts(F.col("text"), pieces, 1).alias("n"),
        tokens.decode(tokens.encode(F.col("text"), words), words).alias("back"),
    ).collect()
    assert [(r.n.n_tokens, r.back) for r in rows] == [(0, ""), (0, ""), (2, "one</w> two</w>"), (2, "one</w> two</w>"), (1, "three</w>")]
    assert [r.n.fitting_chars for r in rows] == [0, 0, 3, 3, 5]
    trips = df.select(tokens.round_trip(F.col("text"), words).alias("t"), tokens.encode(F.col("text"), words).alias("ids")).collect()
    assert [(x.t.decoded, x.t.ids) for x in trips] == [(r.back, x.ids) for r, x in zip(rows, trips)]
    assert df.limit(0).select(tokens.encode(F.col("text"), words)).count() == 0
