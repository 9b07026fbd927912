"""Removal of repeated passages against a plain Python rule."""

import random
import re

import pytest

from mealgrid.llm.substring_dedup import remove_repeated_passages

DDL = "doc_id bigint, text string, hash string"


def plain(rows, window):
    """(kept text, words, removed) by id, from a dictionary of first occurrences."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    seen, out = set(), {}
    for i in sorted(split):
        words, gone = split[i], set()
        for p in range(len(words) - window + 1):
            passage = tuple(words[p : p + window])
            if passage in seen:
                gone.update(range(p, p + window))
            seen.add(passage)
        out[i] = (" ".join(w for p, w in enumerate(words) if p not in gone), len(words), len(gone))
    return out


@pytest.mark.parametrize("first", [5, 10, 20])
def test_matches_dictionary_of_first_occurrences(spark, first):
    rng = random.Random(1)
    word = lambda: rng.choice(["a", "B", "été", "x", "日本", "end.", "\x1c", "q" * 30]) + str(rng.randrange(40))
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 60)]
    rows = [(0, None, "h"), (1, "", None), (2, " \n ", None), (3, "that " * 45, None), (4, "that " * 19, None), (5, "a b " * 30, None)]
    for i in range(6, 90):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += rng.choice(shared) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(40))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(parts), None))
    rows.append((200, rows[40][1], None))
    rng.shuffle(rows)
    got = remove_repeated_passages(spark.createDataFrame(rows, DDL).repartition(5), 20, first, rejoin=True)
    assert got.columns[:3] == ["doc_id", "text", "hash"]
    assert {r.doc_id: (r.text, r["__n_words"], r["__n_removed"]) for r in got.collect()} == plain(rows, 20)


def test_rows_without_own_id_and_empty_tables(spark):
    text = " ".join(map(str, range(25)))
    rows = [(None, text, None), (7, text, None), (7, text, None), (9, text, None)]
    got = sorted((r.doc_id or 0, r["__n_removed"]) for r in remove_repeated_passages(spark.createDataFrame(rows, DDL)).collect())
    assert got == [(0, 0), (7, 25), (7, 25), (9, 25)]
    assert remove_repeated_passages(spark.createDataFrame([], DDL)).count() == 0


def test_documents_without_id_or_sharing_one_keep_a_passage_once(spark):
    passage = " ".join(f"shared{i}" for i in range(30))
    for ids in ([None] * 3, [7] * 3, [None, 7, 7]):
        rows = [(doc_id, f"own{i}\n{passage}  end{i}", None) for i, doc_id in enumerate(ids)]
        got = remove_repeated_passages(spark.createDataFrame(rows, DDL)).collect()
        assert sorted(r["__n_removed"] for r in got) == [0, 30, 30]
        assert {r.text for r in got if r["__n_removed"] == 0} < {text for _, text, _ in rows}  # white space included
        assert all(len(r.text.split(" ")) == 2 for r in got if r["__n_removed"])


def test_long_text(spark):
    text = " ".join(str(i % 70_001) for i in range(400_000))
    (row,) = remove_repeated_passages(spark.createDataFrame([(1, text, None)], DDL)).collect()
    assert (row["__n_words"], row["__n_removed"]) == (400_000, 400_000 - 70_001)
