"""SimHash groups against a comparison of all pairs."""

import random
import re

import pytest
import xxhash

from mealgrid.llm import simhash
from mealgrid.llm.simhash import links, near_duplicates
from mealgrid.operators.components import connected_components

DDL = "doc_id bigint, text string, fp string"


def plain_fingerprint(text, k=3):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    grams = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps, distance):
    root = dict(enumerate(fps))
    root = {i: i for i in root}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(fps))]


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(3)
    vocab = ["the", "OF", "naïve", "x1", "É", "so", "we", "go", "\x1cq", "日本"]
    texts = [None, "", " \t\n", "one", "one two", "a b c"]
    for _ in range(40):
        base = [rng.choice(vocab) + str(rng.randrange(30)) for _ in range(rng.choice([3, 40, 200]))]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "edit"
            texts.append(rng.choice([" ", "\n", "\x0b\x0c"]).join(copy))
    rows = [(i, t, None) for i, t in enumerate(texts)]
    got = sorted(near_duplicates(spark.createDataFrame(rows, DDL)).collect())
    fps = [plain_fingerprint(t) for t in texts]
    assert [int(r.fingerprint, 16) for r in got] == fps
    assert [r.component_id for r in got] == plain_components(fps, 3)
    assert len(set(plain_components(fps, 3))) < len(set(fps))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_links_connect_every_close_pair(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # several blocks for one anchor
    rng = random.Random(distance)
    fps = [0, 2**64 - 1]
    for _ in range(30):
        fps.append(rng.getrandbits(64))
        for _ in range(12):  # steps away from one another, so that groups are chains
            fps.append(fps[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance + 2))))
    fps = sorted(set(fps))
    signed = [(x - 2**64 if x >= 2**63 else x,) for x in fps]
    found = links(spark.createDataFrame(signed, "fp bigint"), distance)
    pairs = [(a % 2**64, b % 2**64) for a, b in found.collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in pairs)
    roots = {r.node: r.root for r in connected_components(found).collect()}
    expected = plain_components(fps, distance)
    groups = {}
    for (x,), e in zip(signed, expected):
        groups.setdefault(e, set()).add(roots.get(x, x))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_long_text_is_counted_in_slices(monkeypatch):
    text = " ".join(str(i % 97) for i in range(500))
    monkeypatch.setattr(simhash, "SLICE", 7)
    assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DDL)).count() == 0
