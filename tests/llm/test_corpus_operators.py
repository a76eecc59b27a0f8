"""Corpus operators against brute force, exact round trips and held-out answers, on small rows made for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from telelake.llm import bpe, decontamination, language, near_duplicates, page_text, ppm, queries, repeats, sharding, site_quality, vector_search
from telelake.llm.frames import split_words

TEXTS = "id long, text string"


def words(rng: random.Random, n: int, alphabet: str = "aeiounrst") -> str:
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n))


def odd_texts() -> list[tuple[int, str | None]]:
    """Shared passages, copies with changed words, repeated runs, and texts that are null, empty or one long word."""
    rng = random.Random(5)
    shared = words(rng, 40)
    base = words(rng, 120).split(" ")
    rows = [words(rng, 60), f"{words(rng, 20)} {shared} é {words(rng, 9)}", f"{words(rng, 5)} {shared}", None, "", " \n ", "one two", "One  two", "x" * 700]
    for _ in range(6):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = words(rng, 1)
        rows.append(" ".join(copy))
    rows += [rows[0], "la " * 90, "日本語" * 60]
    return list(enumerate(rows, 10))


def test_repeated_spans_equal_brute_force(spark):
    rows = odd_texts()
    found = {r.id: [(c.start, c.end) for c in r.cuts] for r in repeats.repeated_spans(spark.createDataFrame(rows, TEXTS), 100, "id").collect()}
    seen, expected = set(), {}
    for number, text in rows:
        data, covered = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered |= set(range(at, at + 100))
            seen.add(data[at : at + 100])
        edges = [i for i in sorted(covered) if i - 1 not in covered], [i + 1 for i in sorted(covered) if i + 1 not in covered]
        if covered:
            expected[number] = list(zip(*edges))
    assert found == expected


def test_texts_stay_readable_without_repeats(spark):
    docs = spark.createDataFrame(odd_texts(), TEXTS).withColumn("cuts", F.lit("clash"))
    left = {r.id: r for r in repeats.without_repeats(docs, 100, "id").collect()}
    assert left[13].text is None and left[25].text == "" and left[10].cuts == "clash"
    assert set(left[27].text) <= set("日本語")


def test_likelihood(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 30, "abcd" if i % 2 else "wxyz"), "even" if i % 2 else "odd", i % 5 != 1) for i in range(60)] + [(99, None, None, False)]
    scored = {r.id: r for r in ppm.scored_documents(spark.createDataFrame(rows, TEXTS + ", kind string, train boolean")).collect()}
    train = [w for _, text, _, learned in rows if learned for w in [*text.split(), None]]
    for number, text, _, _ in rows:
        own = [*(text or "").split(), None]
        base = sum(math.log10((train.count(w) + 0.5) / (len(train) + 0.5 * (len(set(train)) + 1))) for w in own)
        row = scored[number]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in train for w in own), len(train))
        assert math.isclose(row.base_score, base) and row.score < 0


def test_the_byte_model_is_a_distribution():
    context = (ord(" ") | 1 << 48) << 8
    trie = ppm.Trie.of(np.array([ord("a"), ord("b"), ord(" "), context | ord("a")]), np.array([5, 3, 4, 2]))
    for before in (ord(" "), ord("b"), 0):
        chances = 10 ** trie.score(before << 8 | np.arange(256), 0)
        assert math.isclose(chances.sum(), 1) and chances.min() > 0 and chances.argmax() == ord("a")


def test_likelihood_depends_on_the_order_of_words(spark):
    rng = random.Random(9)
    line = "the cat sat on a mat and then it went to sleep by our old fire"
    rows = [(i, line, None, True) for i in range(20)] + [(50, line, None, False), (51, " ".join(rng.sample(line.split(), 16)), None, False)]
    scored = {r.id: r for r in ppm.scored_documents(spark.createDataFrame(rows, TEXTS + ", kind string, train boolean")).collect()}
    assert math.isclose(scored[50].base_score, scored[51].base_score) and scored[50].score > scored[51].score + 5


def test_likelihood_equals_that_of_one_whole_trie(spark, monkeypatch):
    monkeypatch.setattr(ppm, "GROUP", 1000)
    monkeypatch.setattr(ppm, "SLICE", 300)
    monkeypatch.setattr(ppm, "AT_ONCE", 200)
    rows = [(i, text, None, i % 3 > 0) for i, text in odd_texts()]
    scored = {r.id: r.score for r in ppm.scored_documents(spark.createDataFrame(rows, TEXTS + ", kind string, train boolean")).collect()}
    runs = {i: next(ppm.byte_runs(pa.array([text], pa.string())))[1] for i, text, _, _ in rows}
    learned = np.concatenate([runs[i] for i, _, _, train in rows if train])
    trie = ppm.Trie.of(*ppm.trie_nodes(learned, np.zeros_like(learned), np.ones_like(learned), range(ppm.ORDER + 1)))
    assert all(math.isclose(scored[i], trie.score(own, 0).sum(), rel_tol=1e-5) for i, own in runs.items())


def test_likelihood_of_odd_rows(spark):
    """No rows, no training rows, repeated rows, and one word longer than the slices that texts are split into."""
    scored = lambda rows: ppm.scored_documents(spark.createDataFrame(rows, TEXTS + ", kind string, train boolean")).collect()
    assert scored([]) == []
    silent = scored([(1, None, None, False), (1, None, None, False), (2, "", None, False)])
    assert [(r.id, r.n_tokens, r.n_known, r.base_score) for r in silent] == [(1, 1, 0, 0.0), (1, 1, 0, 0.0), (2, 1, 0, 0.0)]
    assert all(math.isclose(r.score, -math.log10(256), rel_tol=1e-6) for r in silent)
    rows = scored([(1, "a b", None, True), (1, "a b", None, True), (3, "x" * (ppm.SLICE + 9), "en", False)])
    assert sorted((r.id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 3, 3, 6), (1, 3, 3, 6), (3, 2, 1, 6)]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 25, letters), name) for i, (letters, name) in enumerate([("aeiklmnu", "fi"), ("bcdrszyw", "pl")] * 60)]
    docs = spark.createDataFrame(rows, TEXTS + ", lang string")
    models = language.fitted(docs.filter("id < 80"))
    found = language.identified(docs.filter("id >= 80").select("id", "text"), models).join(docs, "id").collect()
    assert len(found) == 40 and all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!")], TEXTS)
    assert {(r.lang_pred, r.score) for r in language.identified(odd, models).collect()} == {("und", 0.0)}


def test_tokens_equal_the_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        content = file.read()
    ranks = bpe.read_ranks(content.splitlines())
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, rng = bpe.Transducer(ranks), random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["the", "ing", " ", "  ", "\n", "é", "日本", "😀", "aaaa", "1", "%%", "'s", "\x00", "tion"], k=rng.randint(0, 30)))
        ids = own.encode(text)
        assert ids == library.encode_ordinary(text)
        assert "".join(own.decode(ids, at_once=1)) == text
    docs = spark.createDataFrame(odd_texts(), TEXTS)
    for row in bpe.decoded(bpe.encoded(docs, content), content).join(docs.withColumnRenamed("text", "original"), "id").collect():
        assert row.text == (row.original or "") and row.ids == library.encode_ordinary(row.text)


def test_long_pieces_are_emitted_in_parts():
    """Pieces far longer than the window, of bytes that tokens overlap in, against plain merging."""
    ranks = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate([b"ab", b"ba", b"aba", b"abab", b"aa", b"bab"])}
    transducer = bpe.Transducer(ranks)
    draw = random.Random(5)
    for data in (b"a" * 9001, b"ab" * 4500, bytes(draw.choices(b"abc", k=9001))):
        assert transducer.encode_piece(data) == transducer._merge(data)


def test_words_of_a_slice():
    sizes, codes, words = split_words(pa.array(["a b", "c", "D e d", "g"]).slice(2))
    assert sizes.tolist() == [3, 1]
    assert [words[c].as_py() for c in codes] == ["d", "e", "d", "g"]


@pytest.mark.parametrize("n", [4, 5])
def test_groups_of_near_copies_equal_brute_force(spark, n):
    rows = odd_texts()
    sets = {}
    for number, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[number] = {tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()
    group = {number: number for number in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, TEXTS), n, 80).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    text = [f"w{i}" for i in range(200)]
    rows = []
    for number in range(300):  # made up: copies of one text, each with up to four words replaced
        own = list(text)
        for at in rng.sample(range(200), rng.randint(1, 4)):
            own[at] = f"x{rng.random()}"
        rows.append((number, " ".join(own)))
    compared, close = [], near_duplicates._close
    monkeypatch.setattr(near_duplicates, "_close", lambda pairs, *rest: compared.append(pairs.count()) or close(pairs, *rest))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, TEXTS), 4, 80).collect()
    assert {row.component for row in found} == {0}
    assert sum(compared) <= 4 * len(rows)


def test_resharding_moves_no_more_than_it_must(spark, tmp_path):
    assert sharding.cheapest_flow({0: 10, 1: 2}, {0: 4, 1: 4, 2: 4}) == {(0, 0): 4, (1, 1): 2, (0, 2): 4, (0, 1): 2}
    with pytest.raises(ValueError):
        sharding.cheapest_flow({0: 10}, {0: 9})
    rows = spark.range(600).select("id", (F.col("id") % 7 + 1).alias("size"), (F.col("id") % 3).cast("int").alias("old"))
    plan = sharding.resharded(rows, 4).toPandas()
    sizes = plan.groupby("shard")["size"].sum()
    assert len(plan) == 600 and sizes.max() - sizes.min() <= 14
    assert all(sorted(g) == list(range(len(g))) for _, g in plan.groupby("shard")["slot"])
    assert plan[plan["old"] != plan["shard"]]["size"].sum() <= plan["size"].sum() / 4 + 14
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    touched = sharding.rewritten(docs, spark.createDataFrame(plan), str(tmp_path / "new"))
    assert touched == [0, 1, 2, 3] and spark.read.parquet(str(tmp_path / "new")).count() == 600


def test_benchmark_passages_with_changed_words(spark):
    rng = random.Random(8)
    item = words(rng, 30).split(" ")
    changed = [w if i % 10 != 4 else "changed" for i, w in enumerate(item)]
    rows = [(1, f"{words(rng, 30)} {' '.join(item)}"), (2, " ".join(changed).upper()), (3, " ".join(item[8:24])), (4, words(rng, 80)), (5, None), (6, "")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item long, text string")
    found = {(r.id, r.item): (r["shift"], r.n_equal) for r in decontamination.contaminated(spark.createDataFrame(rows, TEXTS), items).collect()}
    assert found == {(1, 7): (30, 30), (2, 7): (0, 27), (3, 7): (-8, 16)}


def test_quality_and_sites(spark):
    """The insults here stand for those of real toxic documents."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        text = words(rng, 40)
        poor, toxic = i % 10 == 0, i % 10 == 5
        text = text.replace(" ", "### ") if poor else f"{text} you dimwit {words(rng, 5)}" if toxic else text
        rows.append((i, text, f"host{i % 4}", None, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows, TEXTS + ", host string, path string, quality int, toxic int")
    model = site_quality.fitted(docs.select("id", "text"), docs.filter("id < 200").select("id", "quality", "toxic"))
    found = site_quality.scored(docs, model).join(docs.select("id", "quality", "toxic"), "id").filter("id >= 200").collect()
    assert len(found) == 200 and all((r.chance >= 0.5) == (r.quality == 0 or r.toxic == 1) for r in found)


def test_every_telling_word_counts():
    """The insults are made up for the test. Each toxic text has the first; the new ones have only another."""
    rng = random.Random(6)
    toxic = np.arange(400) % 8 == 0
    texts = [f"{words(rng, 40)} dimwit {['blockhead', 'numbskull'][i // 8 % 2]}" if t else words(rng, 40) for i, t in enumerate(toxic)]
    model = site_quality.TextClassifier.of(pa.array(texts), np.zeros(400), toxic.astype(int))
    new = [f"{words(rng, 20)} {word} {words(rng, 20)}" for word in ("blockhead", "numbskull", "harmless")]
    assert (model.chance(pa.array(new)) >= 0.5).tolist() == [True, True, False]


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-50, 50, (300, 6))
    vectors[50:90] = vectors[50]  # ties and one very common vector
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = vector_search.largest_products(frame.filter("id % 20 = 0"), frame, 10).collect()
    got = {(r["query"], r["rank"]): (r.id, r.score) for r in found}
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:10]
        assert [got[query, k + 1] for k in range(10)] == [(i, scores[i]) for i in best]


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>First<br>line <b>bold<p>Second &lt;x&gt;</p><script>if (a < b) "</p>"</script></article>
    <section id="comments"><p>Nice!</p></section><footer>&copy; site</footer></body></html>"""
    same = "<p>All our pages end with these same nine words</p>"
    rows = [(1, "http://a.test/1", page), (2, "http://b.test/1", f"<p>Alpha beta gamma delta epsilon zeta eta</p>{same}"), (3, "http://b.test/2", f"<p>Other words</p>{same}"), (4, None, None), (5, "", "")]
    found = {r.id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    assert found == {1: "A & B\nFirst line bold\nSecond <x>", 2: "Alpha beta gamma delta epsilon zeta eta", 3: "Other words", 4: "", 5: ""}


def test_pages_without_an_article_keep_phrases_that_recur(spark):
    rng = random.Random(12)
    phrase, footer = "as we said at the end of the day", "Read all our news on paper every single morning"
    own = [f"{words(rng, 12)} {phrase} {words(rng, 2)}" if i < 2 else words(rng, 30) for i in range(40)]
    html = [f"<p>{footer}</p><p>{text}</p><p>{footer}</p><p>{footer} {i}</p>" for i, text in enumerate(own)]
    rows = [(i, f"http://c.test/{i}", page) for i, page in enumerate(html)]
    found = {r.id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    assert found == {i: f"{text}\n{footer} {i}" for i, text in enumerate(own)}


def test_links_at_the_threshold_survive_unlike_signatures(spark):
    """Eight of ten words in common, but signatures that differ far more than they do on average."""
    texts = [f"{' '.join(f'w{i}x{k}' for k in range(8))} {end}{i}" for i in range(20_000) for end in "ab"]
    values = np.frombuffer(b"".join(map(near_duplicates.signature, near_duplicates.shingle_sets(pa.array(texts), 1))), np.uint16).reshape(-1, 2, near_duplicates.VALUES)
    pair = int((values[:, 0] != values[:, 1]).sum(1).argmax())
    assert 26 <= (values[pair, 0] != values[pair, 1]).sum() < 32
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts[2 * pair : 2 * pair + 2])), TEXTS), 1, 80).collect()
    assert [r.component for r in found] == [0, 0]


def test_shards_are_written_and_read_back(spark, tmp_path, monkeypatch):
    rows = [(i, text) for i, text in odd_texts()]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    written, write = [], sharding.rewritten
    monkeypatch.setattr(sharding, "rewritten", lambda docs, plan, folder: written.append(folder) or write(docs, plan, folder))
    found = queries.even_shards(spark, str(tmp_path), 3, 4).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows}
    files = {r.doc_id: (r.shard, r.slot) for r in spark.read.parquet(*written).collect()}
    assert len(found) == len(rows) and files and files.items() <= {r.doc_id: (r.shard, r.slot) for r in found}.items()


def test_a_shard_without_bytes_keeps_its_rows(spark):
    rows = spark.range(30).select("id", F.when(F.col("id") % 10 == 3, 0).otherwise(5).cast("long").alias("size"), F.when(F.col("id") % 10 == 3, 1).otherwise(F.col("id") % 2 * 2).cast("int").alias("old"))
    plan = sharding.resharded(rows, 4).collect()
    assert sorted(r.id for r in plan) == list(range(30))


def test_two_pages_of_a_host_may_share_an_article(spark):
    rng = random.Random(13)
    shared, footer = words(rng, 60), words(rng, 25)
    own = [shared if i in (3, 7) else words(rng, 40) for i in range(12)]
    rows = [(i, f"http://d.test/{i}", f"<p>{text}</p><p>{footer}</p>") for i, text in enumerate(own)]
    found = {r.id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    assert found == dict(enumerate(own))


def test_unclosed_tags_take_time_in_proportion():
    began = time.process_time()
    assert "x" in page_text.blocks("<b " * 100_000 + "x")[-1].text
    assert time.process_time() - began < 10
