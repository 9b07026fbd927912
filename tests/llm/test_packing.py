"""Packing: token ids against the tokenizers library, places by their own rules."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from mealgrid.llm.packing import WordTokens, pack, plan_slots, sequences, token_pieces
from mealgrid.session import materialize

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_single_words_match_the_library():
    tokenizer = Tokenizer.from_file(PATH)
    with open(PATH, "rb") as f:
        tokens = WordTokens(f.read())
    rng = random.Random(3)
    letters = [*map(chr, range(0x21, 0x250)), "e\u0301", "Σ", "日", "\u0301", *"etaoinéèüñß" * 20]
    for _ in range(20_000):
        word = "".join(rng.choices(letters, k=rng.randrange(1, 9))) + rng.choice(["", ".", ",", ".,"])
        expected = tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(tokens.of_word(word), "<u4").tolist() == expected, word


def plain_best_fit(lengths, capacity):
    """Sequences that best fit needs when it takes the pieces one by one, longest first."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        at = min((i for i, room in enumerate(rooms) if room >= n), key=rooms.__getitem__, default=None)
        if at is None:
            rooms.append(capacity - n)
        else:
            rooms[at] -= n
    return len(rooms)


def test_pieces_and_sequences(spark):
    rng = random.Random(4)
    parts = ["The", "it's", "É", "é", " ", "\n", "\t", " ", "😀", "<|endoftext|>", "12,5", "İ", "ΑΣ", "\x1c", "thereof", "́x"]
    texts = [None, "", " ", "long " * 9000] + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    pieces = materialize(token_pieces(docs, PATH, capacity=256))
    tokenizer = Tokenizer.from_file(PATH)
    found = defaultdict(list)
    for r in sorted(pieces.collect()):
        assert r.start == 256 * r.piece and r.length == len(r.ids) // 4
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert all(found[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts))

    placed = pack(pieces.drop("ids"), 256)
    spans = defaultdict(list)
    for r in placed.collect():
        spans[r.sequence_id].append((r.offset, r.length, r.doc_id, r.piece))
    assert sum(map(len, spans.values())) == pieces.count()
    for parts in spans.values():
        ends = np.cumsum([n for _, n, *_ in sorted(parts)])
        assert [at for at, *_ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(spans) <= plain_best_fit([r.length for r in pieces.collect()], 256)

    by_piece = {(r.doc_id, r.piece): r.ids for r in pieces.collect()}
    for r in sequences(pieces, placed).collect():
        assert r.ids == b"".join(by_piece[d, p] for _, _, d, p in sorted(spans[r.sequence_id]))


def test_plan_uses_every_piece_once():
    rng = random.Random(1)
    for _ in range(50):
        counts = {rng.randint(1, 100): rng.randint(0, 50) for _ in range(rng.randint(1, 40))}
        used, fill = Counter(), defaultdict(int)
        for length, first, last, copies, offset, sequence in plan_slots(counts, 100):
            assert first == used[length]
            used[length] += last - first + 1
            for i in range(last - first + 1):
                fill[sequence + i // copies] += length
        assert +Counter(counts) == used and max(fill.values(), default=0) <= 100
        assert sorted(fill) == list(range(len(fill)))
    counts = {n: 3000 // n + n % 7 for n in range(1, 4097)}
    plan = plan_slots(counts, 4096)
    needed = max(sequence + (last - first) // copies for _, first, last, copies, _, sequence in plan) + 1
    assert needed <= 1.001 * sum(n * c for n, c in counts.items()) / 4096 and len(plan) < 20_000
    assert len(plan_slots({4096: 10**9, 1: 10**9, 95: 3}, 4096)) < 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack(materialize(token_pieces(docs, PATH))).count() == 0
