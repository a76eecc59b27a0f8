"""Phrases, spelling variants and nearest neighbours against brute force, on small rows made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from telelake.llm import collocations, one_bit_search, spelling

CORPUS = "lang string, text string, phrase string, n string"


def odd_corpus() -> list[tuple[str | None, str | None, str, str]]:
    """Texts of few words with phrases among them, in three languages; some null, empty, repeated or very long."""
    rng = random.Random(6)
    words = ["New", "york", "city", "á", "of", "the", "rose", "a\x00b", "é.t", "x\ty", "  ", "end.\n", "up, down", "İ", "z" * 400]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, range(15, 0, -1), k=rng.randint(0, 60)))) for _ in range(120)]
    rows += [rows[0]] * 5 + [("en", None), ("en", ""), ("xx", " . "), ("fr", "la la. " * 3000)]
    return [(*row, "clash", "clash") for row in rows]


def brute_force_phrases(rows, least: int, share: int, top: int):
    counts, total, expected = defaultdict(Counter), Counter(), []
    for lang, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        found = []
        for phrase, a in count.items():
            longer = max((b for p, b in count.items() if len(p) == 3 and b >= least and phrase in (p[:2], p[1:])), default=0)
            if len(phrase) > 1 and a >= least and 100 * longer < share * a:
                cuts = [(10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        expected += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(expected)


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_equal_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "AT_ONCE", 3000)
    rows = odd_corpus()
    found = collocations.collocations(spark.createDataFrame(rows, CORPUS), least=4, top=top)
    expected = brute_force_phrases(rows, 4, 50, top)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 10


def test_scores_of_phrases_are_exact_beyond_64_bits(spark, monkeypatch):
    """Counts as of a corpus of trillions of words."""
    huge = 3_000_000_000_001
    counts = spark.createDataFrame([("en", "a", huge), ("en", "b", huge + 2), ("en", "a b", huge - 1)], "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: (spark.createDataFrame([("en", huge * 2)], "lang string, total long"), counts))
    row = collocations.collocations(counts).first()
    assert row.score == 10**6 * (huge - 1) ** 2 // (huge * (huge + 2))


def edits(word: str, alphabet: str) -> set[str]:
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}
    return (cut | put | {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in alphabet}) - {word}


@pytest.mark.parametrize("block", [7, 20_000])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    """Words over two letters, so that many are near; blocks of seven words spread a shared beginning over many tasks."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(7)
    words = ["".join(rng.choices("aé", k=rng.randint(4, 9))) for _ in range(60)] + ["b" * 3000, "b" * 3001, "house", "houses", "Ärger", "ärger"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))) + rng.choice(["", "1", "É"]), "clash") for _ in range(60)]
    rows += [(None, "x"), ("", "x"), ("12 !", "x"), *rows[:3], ("house " * 4000, "x"), ("stone " * 3 + "stones " * 8 + "stoness " * 20, "x")]
    count = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for text, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: edits(w, "aéÉbhousetnÄärg") & count.keys() if len(w) < 99 else {v for v in count if len(v) > 99} - {w} for w in count}
    form = {w: min(near[w], key=lambda v: (-count[v], v)) for w in count if near[w]}
    form = {w: v for w, v in form.items() if count[v] >= 2 * count[w]}
    expected = {}
    for word in count:
        root = word
        while root in form:
            root = form[root]
        expected[word] = (form.get(word), root, count[word], len(near[word]), count.get(form.get(word)))
    found = spelling.variants(spark.createDataFrame(rows, "text string, word string")).collect()
    assert {row.word: tuple(row)[1:] for row in found} == expected and len(found) == len(expected)
    assert any(expected[w][0] != expected[w][1] for w in form)


def test_nearest_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(one_bit_search, "BLOCK", 300)
    monkeypatch.setattr(one_bit_search, "QUERY_PART", 20)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 24)).astype(np.float32)
    vectors[:400] = vectors[0] + 0.2 * draw.normal(size=(400, 24))  # a crowd
    vectors[700:720] = vectors[700]  # ties
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(1500, None, "x"), (1520, [0.0] * 24, "x"), (1540, [float("nan")] * 24, "x"), (1560, [None] + [1.0] * 23, "x"), rows[40]]
    found = defaultdict(list)
    for row in one_bit_search.most_similar(spark.createDataFrame(rows, "id long, vector array<float>, score string"), F.col("id") % 20 == 0).orderBy("query", "rank").collect():
        found[row.query].append((row.id, row.score))
    assert set(found) == set(range(0, 1500, 20)) and all(len(near) == 20 for near in found.values())
    hits, exact = 0, vectors.astype(float) @ vectors.astype(float).T
    for query, near in found.items():
        order = [i for i in np.lexsort((np.arange(1500), -exact[query])) if i != query][:20]
        hits += len(set(order) & {i for i, _ in near})
        assert np.allclose([s for _, s in near], exact[query][[i for i, _ in near]], rtol=1e-12) and near == sorted(near, key=lambda r: (-r[1], r[0]))
    assert hits >= 0.99 * 20 * len(found)
    assert [i for i, _ in found[700]][:19] == list(range(701, 720))


def test_few_or_no_rows(spark):
    none = spark.createDataFrame([], "id long, vector array<float>")
    assert one_bit_search.most_similar(none, F.col("id") > 0).collect() == []
    three = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "id long, vector array<double>")
    assert [tuple(r) for r in one_bit_search.most_similar(three, F.col("id") == 2).orderBy("rank").collect()] == [(2, 1, 1, 3.0), (2, 2, 0, 1.0)]
    texts = spark.createDataFrame([], CORPUS)
    assert collocations.collocations(texts).collect() == [] and spelling.variants(texts).collect() == []
