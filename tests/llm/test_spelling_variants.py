"""Near words and forms against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import product

from mealgrid.llm.spelling_variants import Acceptor, spelling_variants, with_slips, word_counts


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def test_the_acceptor_is_minimal_and_finds_each_pair_once():
    words = sorted({"", "a", "aa", "aab", "ab", "abab", "b", "ba", "bab", "xab"})
    acceptor = Acceptor(words)
    assert sorted(acceptor.common(len(acceptor.moves) - 1, len(acceptor.moves) - 1)) == words
    got = Counter(frozenset(p) for p in acceptor.near_pairs())
    assert got == Counter({frozenset((a, b)): 1 for a in words for b in words if one_edit(a, b)})
    same_ends = Acceptor([a + b for a, b in product("abc", ("x", "xy", "z"))])
    assert len(same_ends.moves) == 4  # the beginning, after the first letter, after x, the end


def test_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.choice((6, 7, 8, 9, 12, 13, 16)))) for _ in range(500)}
    for word in sorted(words)[:200]:  # near words at every place of longer words
        at = rng.randrange(len(word))
        words |= {w for w in (word[:at] + "c" + word[at:], word[:at] + word[at + 1 :]) if len(w) >= 6}
    words |= {"z" * k for k in range(6, 70)}
    n = {w: rng.choice((5, 5, 6, 30, 200, 2000)) for w in words}
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(sorted(n.items()), "word string, n bigint")).collect()}
    assert got.keys() == n.keys()
    forms = {}
    for word in words:
        near = [w for w in words if one_edit(w, word)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        forms[word] = best if best and n[best] >= 5 * n[word] else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n[word], len(near), forms[word])
        assert got[word].form_n == n.get(forms[word])
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_words_of_odd_texts(spark):
    texts = [None, "", "short word", "Straße ÉCOLE Banana banana", "Banana " * 800, "x" * 5000 + " anything" * 3, "中文 banana中banana"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "unnamed " * 6), (4, texts[4])]
    expected = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            expected[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 3 == 0 else run] += 1
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, word int")
    got = {r.word: r.n for r in word_counts(with_slips(docs, every=3)).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}


def test_an_empty_vocabulary(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []
