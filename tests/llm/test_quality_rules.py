"""Quality rules against plain Python counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealgrid.llm.quality_rules import apply_rules, jensen_shannon, quality_verdicts

DDL = "doc_id bigint, text string, lang string, n_words string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = Counter(windows)
    covered = {j for i, w in enumerate(windows) if twice[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match(spark):
    rng = random.Random(6)
    parts = ["the", "of", "été", "#tag", "a|b", "\x1c", "日本", "x.", "<b>", "😀", "&"]
    texts = [None, "", " \n\t ", "a\n \n\na\nb\na\n", "one two three four", "a " * 30, "\r\nA\r\nA\r\n", "w " * 20_000]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", " ", "\n", " \t"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en", "x") for i, t in enumerate(texts)], DDL)
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    for i, t in enumerate(texts):
        r, e = got[i], plain(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == e
        assert r.base_failed == (e[0] < 10 or 100 * e[4] > 20 * e[0])
        assert not (r.base_failed and r.kept)


def test_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.2, 0.7]
    m = (np.array(p) + q) / 2
    kl = lambda x: sum(a * np.log2(a / b) for a, b in zip(x, m) if a)
    row = spark.range(1).select(*[jensen_shannon(*[F.array(*map(F.lit, v)) for v in pair]).alias(n) for n, pair in (("a", (p, q)), ("b", (p, p)), ("c", ([1.0, 0.0], [0.0, 1.0])))]).first()
    assert row.a == pytest.approx(((kl(p) + kl(q)) / 2) ** 0.5) and row.b == 0 and row.c == 1


def test_unusual_texts_go_and_usual_ones_stay(spark):
    rng = random.Random(2)
    vocab = ["the"] * 6 + ["of", "and", "to", "in"] * 3 + [f"{a}{b}" for a in ("th", "er", "on") for b in ("ing", "ation", "ed")]
    usual = [" ".join(rng.choice(vocab) for _ in range(300)) for _ in range(60)]
    shout, table = usual[0].upper(), " | ".join(f"{i}" for i in range(300))
    rows = [(i, t, "en", None) for i, t in enumerate([*usual, shout, table, "THE CAT SAT ON THE MAT BUT WAS TOO SHORT TO JUDGE"])]
    plan = apply_rules(spark.createDataFrame(rows, DDL))
    assert {r.doc_id for r in plan.filter("NOT kept").collect()} == {60, 61}
    assert "Python" not in plan._jdf.queryExecution().toString()


def test_junk_stays_unusual_however_much_there_is(spark, tmp_path):
    rng = random.Random(5)  # texts made up for the test
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randrange(3, 9)))
    prose = lambda: " ".join(rng.choices(["the", "of", "and", "to", "in", word()], [5, 3, 2, 2, 1, 87])[0] for _ in range(400))
    rows = [(i, prose(), "en", None) for i in range(20)]
    rows += [(100 + i, " | ".join(word() for _ in range(200)), "en", None) for i in range(40)]
    rows += [(200 + i, " ".join(str(rng.randrange(10**6)) for _ in range(200)), "xx", None) for i in range(40)]
    spark.createDataFrame(rows, DDL).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in quality_verdicts(spark, str(tmp_path)).filter("kept").collect()} == set(range(20))


# Written for this test: plain prose in languages without a reference.
ITALIAN = """La mattina il mercato della piazza apre presto e le voci dei venditori arrivano fino alle finestre di casa.
Mia nonna scende con la borsa di tela, saluta il panettiere e si ferma a parlare con la signora che vende i fiori.
Poi sceglie i pomodori uno per uno, li pesa con la mano e chiede sempre se sono di ieri o di oggi. Il ragazzo ride e
dice che sono di oggi, ma lei non ci crede e ne prende solo quattro. Quando torna a casa mette la pentola sul fuoco,
taglia la cipolla e il basilico, e la cucina si riempie di un profumo che ricordo ancora. Di sera mangiamo tutti
insieme e parliamo di quello che faremo domani, se non piove e se il treno per il mare parte in orario."""
POLISH = """Rano na rynku jest cicho i tylko piekarz otwiera drzwi, a zapach chleba idzie przez całą ulicę. Babcia wychodzi
z domu z torbą na zakupy i idzie powoli, bo na chodniku jest jeszcze lód. Na targu ogląda jabłka, pyta o cenę i mówi, że w
zeszłym roku były tańsze. Sprzedawca śmieje się i dodaje jej dwa jabłka za darmo. Potem babcia wraca do domu, stawia garnek na
kuchni i gotuje zupę z ziemniaków i grzybów. W południe przychodzą dzieci ze szkoły i siadają przy stole. Każde z nich mówi o
tym, co się stało na lekcji, a babcia słucha i się uśmiecha. Wieczorem siedzi przy oknie i czyta gazetę, aż na
dworze robi się ciemno i w domu jest spokój."""
JAPANESE = "朝の 市場は とても 静かで、 パン屋の 匂いが 通りに 広がる。 祖母は 布の 袋を 持って ゆっくり 歩き、 花を 売る 人に 挨拶を する。 "


def test_prose_in_other_languages_stays(spark, tmp_path):
    long_japanese = " ".join("".join(random.Random(i).sample(JAPANESE.replace(" ", ""), 9)) for i in range(120))
    junk = " ".join(f"{w}{'&&&' if i % 2 else '###'}" for i, w in enumerate(ITALIAN.split()))
    texts = [ITALIAN, POLISH, JAPANESE, long_japanese, junk]
    spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DDL).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality_verdicts(spark, str(tmp_path)).collect()}
    assert got[0].n_words > 100 and got[1].n_words > 100
    assert [got[i].kept for i in range(5)] == [True, True, True, True, False]


def test_own_frequent_words_are_counted(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["ma", "è", "qui", "x1", "più.", *(f"q{c}" for c in "abcdefgh")], k=rng.randrange(100, 300))) for _ in range(30)]
    got = {r.doc_id: r.n_frequent for r in apply_rules(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DDL)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == sum(n for _, n in Counter(w for w in text.split() if w.isalpha()).most_common(5))


def test_empty_table(spark):
    assert apply_rules(spark.createDataFrame([], DDL)).count() == 0
