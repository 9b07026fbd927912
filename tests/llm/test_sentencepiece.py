"""Encoding and decoding against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from mealgrid.llm.sentencepiece import MergeModel, decode, encode, split_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def model():
    with open(PATH, "rb") as f:
        return MergeModel(f.read())


def ids_of(model, text):
    return [i for word in split_words(text) if word for i in model.encode_word(word)]


def cases():
    rng = random.Random(5)
    pieces = ["the", "in", "ing", " ", "  ", "\n", "\t", "é", "日本", "😀", "▁", "a", "aaaa", "<s>", "▁▁", "0", "12", "\x00", "||", "ſ", "न", "্", "ation", "er", "re", ".", "!!!", "​", "\r\n", "<0x0A>"]
    yield from ["", " ", "\n", "a", " a", "a ", "\n\n a", "a\n b", "x" * 3000, "ab" * 999]
    yield from (" " * n for n in range(1, 70))
    yield from ("a" + " " * n + "b" for n in range(1, 40))
    for _ in range(3000):
        yield "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
    for _ in range(3000):
        yield "".join(rng.choice("abdeinorst THE.,é\n") for _ in range(rng.randrange(1, 60)))


def test_ids_match_the_library(library, model):
    for text in cases():
        assert ids_of(model, text) == library.encode(text), repr(text)


@pytest.mark.parametrize("text", ["x", " ", "ab", "=-", "的一"])
def test_long_runs(library, model, text):
    for run in (text * 100_000, "a" + text * 50_000 + "b c"):
        assert ids_of(model, run) == library.encode(run)


def test_every_pair_of_common_pieces(library, model):
    rng = random.Random(9)
    pieces = list(model.ids)
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=3)).replace("▁", " ")
        assert ids_of(model, text) == library.encode(text), repr(text)


def test_decoding_any_ids_matches_the_library(library, model):
    rng = random.Random(2)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(259), rng.randrange(32_000), 28705, 0]) for _ in range(rng.randrange(8))]
        assert model.decode(np.array(ids, "<u4")) == library.decode(ids), ids


def test_frames(spark, library):
    rows = [(1, "Of two  minds", "x"), (2, None, "y"), (3, "", None), (4, "word " * 30_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = {r.doc_id: r for r in decode(encode(docs, PATH), PATH).collect()}
    for i, text, _ in rows:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode(text or "", add_bos=True, add_eos=True)
        assert got[i].decoded == (text or "")
    assert encode(docs.limit(0), PATH).count() == 0
