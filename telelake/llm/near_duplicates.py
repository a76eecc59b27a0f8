"""Near-duplicates: documents whose sets of word shingles are alike, found by a multi-index join of MinHash signatures.

A signature has ``CHUNKS`` times ``WIDTH`` values of 16 bits, each equal for two sets with the chance of their
similarity. Two signatures that differ in fewer than 2 * ``CHUNKS`` places have, by the pigeonhole principle, a chunk with
at most one difference. So each chunk is looked up once for each place left out, and no such pair is missed. At a
similarity of 0.8, 13 of 65 values differ on average. Pairs that meet under a key go on to the full sets unless so many
values differ that fewer than one in ``LOST`` pairs of the wanted similarity would have as many.

Equal sets are one node. The sets that share a key are first compared with the one of them that shares most keys with others.
In a large group of near-copies that is the one closest to the text they all come from, so nearly every member is linked by
few comparisons. Among the sets whose groups are still apart, two can only be alike if they share one of their rarest
shingles, at places near the front of both. They are joined on these. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from telelake.llm.components import smallest_reachable
from telelake.llm.frames import slices, split_words, stored, unused_name

CHUNKS = 13
WIDTH = 5
VALUES = CHUNKS * WIDTH
LOST = 5_000_000
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Largest number of documents whose ids are sent to every task; beyond it, ids and texts meet in a shuffle.
BROADCAST_IDS = 2_000_000
#: Documents that tell common shingles from rare ones.
SAMPLE = 5_000
#: Texts of the sample whose shingles are worked out together.
AT_ONCE = 500
#: Bytes of text whose shingles are worked out together in a task, to save memory.
BYTES_AT_ONCE = 2 << 20


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct runs of ``words`` words; a shorter text is one run."""
    sizes, codes, distinct = split_words(texts)
    hashes = pd.util.hash_array(np.array(distinct.to_pylist(), object), categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs = _mixed(runs * _STEP + hashes[k : k + len(runs)])
    end = 0
    for n in sizes:
        start, end = end, end + n
        if n >= words:
            yield np.unique(runs[start : end - words + 1])
        elif n:
            h = np.uint64(n)
            for x in hashes[start:end]:
                h = _mixed(np.array([h]) * _STEP + x)[0]
            yield np.array([h], np.uint64)
        else:
            yield hashes[:0]


def signature(shingles: np.ndarray) -> bytes:
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[begin : begin + 4096, None] * _FACTORS).min(0), out=least)
    return (_mixed(least) >> np.uint64(48)).astype(np.uint16).tobytes()


def _signed(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BYTES_AT_ONCE):
                rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), signature(s)) for s in shingle_sets(part["text"], words)]
                n, key, values = zip(*rows)
                yield pa.record_batch({"id": part["id"], "n": pa.array(n, pa.int64()), "same": pa.array(key, pa.binary()), "signature": pa.array(values, pa.binary())})

    return docs.select("id", "text").mapInArrow(run, "id long, n long, same binary, signature binary")


def _keys(signed: DataFrame) -> DataFrame:
    """Each signature under every chunk with one place left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, CHUNKS, WIDTH).astype(np.uint64)
            keys = []
            for out in range(WIDTH):
                key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(WIDTH) + np.uint64(out) + np.uint64(1)
                for place in range(WIDTH):
                    if place != out:
                        key = _mixed(key * _STEP + values[:, :, place])
                keys.append(key)
            keys = np.concatenate(keys, 1)
            yield pa.record_batch({"key": keys.ravel().view(np.int64), "id": np.repeat(batch["id"].to_numpy(), keys.shape[1])})

    return signed.select("id", "signature").mapInArrow(run, "key long, id long")


@F.pandas_udf(IntegerType())
def _differences(a: pd.Series, b: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, VALUES) for x in (a, b))
    return pd.Series((a != b).sum(1), dtype="int32")


def _too_many_differences(percent: int) -> int:
    """The least number of values in which fewer than one in ``LOST`` pairs of this similarity differ."""
    chance = lambda n: comb(VALUES, n) * (1 - percent / 100) ** n * (percent / 100) ** (VALUES - n)
    return next(n for n in range(VALUES + 2) if LOST * sum(map(chance, range(n, VALUES + 1))) < 1)


def _close(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose signatures don't rule out a similarity of ``percent``."""
    for end in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("id").alias(end), F.col("signature").alias(f"of_{end}")), end)
    return pairs.filter(_differences("of_a", "of_b") < _too_many_differences(percent)).select("a", "b")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets have at least ``percent`` of their union in common."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("wanted")).union(pairs.select("b")).distinct()
    wanted = F.broadcast(wanted) if 2 * pairs.count() <= BROADCAST_IDS else wanted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BYTES_AT_ONCE):
                sets = [s.view(np.int64) for s in shingle_sets(part["text"], words)]
                yield pa.record_batch({"id": part["id"], "shingles": pa.array(sets, pa.list_(pa.int64()))})

    texts = docs.join(wanted, F.col("id") == F.col("wanted"), "left_semi").select("id", "text")
    sets = stored(texts.mapInArrow(run, "id long, shingles array<long>"), "shingles")
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"of_{end}")), end)
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of ``SAMPLE`` documents have, sorted, and how many have each."""
    texts = docs.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("text").toArrow()["text"].combine_chunks()
    parts = [np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts.slice(at, AT_ONCE), words)]) for at in range(0, len(texts), AT_ONCE)]
    shingles, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
    return shingles[n > 1], n[n > 1]


def _sharing_rare_shingles(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``sets`` (id, component) of different components that may have ``percent`` of their union in common.

    All sets are put in the same order, rare shingles first. If two sets are alike, the first shingle that they share stands
    so near the front of both that enough others can follow. So it is among the first fifth or so of the larger set, and
    among even fewer of the smaller. Which shingles count as rare comes from a sample; the order changes what is compared, not what
    is found.
    """
    texts = stored(docs.join(sets, "id").select("id", "component", "text"), "texts-apart")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(texts, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, often = common.value
        for batch in batches:
            for part in slices(batch, "text", BYTES_AT_ONCE):
                fronts, sizes = [], []
                for own in shingle_sets(part["text"], words):
                    near = np.minimum(np.searchsorted(shingles, own), max(len(shingles) - 1, 0))
                    n = np.where(shingles[near] == own, often[near], 0) if len(shingles) else np.zeros(len(own))
                    fronts.append(own[np.lexsort((own, n))][: len(own) - -(-percent * len(own) // 100) + 1])
                    sizes.append(len(own))
                lengths = [len(front) for front in fronts]
                yield pa.record_batch({
                    "id": np.repeat(part["id"].to_numpy(), lengths),
                    "component": np.repeat(part["component"].to_numpy(), lengths),
                    "n": np.repeat(np.array(sizes, np.int32), lengths),
                    "place": np.concatenate([np.zeros(0, np.int32), *(np.arange(k, dtype=np.int32) for k in lengths)]),
                    "shingle": np.concatenate([np.zeros(0, np.uint64), *fronts]).view(np.int64),
                })

    rows = stored(texts.mapInArrow(run, "id long, component long, n int, place int, shingle long"), "rare-shingles")
    larger, smaller = (rows.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "n", "place")]) for x in "ab")
    smaller = smaller.filter((100 + percent) * (F.col("n_b") - F.col("place_b")) >= 2 * percent * F.col("n_b"))
    follow = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    may_be_alike = (
        (larger["shingle"] == smaller["shingle"])
        & ((F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("id_a") > F.col("id_b"))))
        & (F.col("component_a") != F.col("component_b"))
        & ((100 + percent) * follow >= percent * (F.col("n_a") + F.col("n_b")))
    )
    return larger.join(smaller, may_be_alike).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def _still_apart(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets (id, component) of ``keys`` (key, id) that share a key with a set of another component, by ``groups``."""
    placed = keys.join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = stored(placed.select("key", "id", F.coalesce("component", "id").alias("component")), "placed-keys")
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    return placed.join(apart.select("key"), "key").select("id", "component").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent``, directly or through others.

    ``docs`` has id (long, not null) and text. Returns id, n_shingles and component, the smallest id of the group.
    Null texts and those without words have no shingles and stay alone.
    """
    docs = docs.select("id", "text")
    signed = stored(_signed(docs, words), "signatures")
    sets = signed.filter("n > 0").groupBy("same").agg(F.min("id").alias("first"))
    sets = stored(sets, "sets")
    nodes = signed.join(sets.select(F.col("first").alias("id")), "id", "left_semi")
    keys = _keys(nodes)
    shared = keys.groupBy("key").agg(F.count("*").alias("sets")).filter("sets > 1")
    shared = stored(keys.join(shared, "key").select("key", "id", "sets"), "shared-keys")

    near = shared.groupBy("id").agg(F.sum("sets").alias("near"))
    pivots = shared.join(near, "id").groupBy("key").agg(F.max(F.struct("near", "id")).alias("pivot")).select("key", F.col("pivot.id").alias("a"))
    pairs = shared.join(pivots, "key").filter("id != a").select("a", F.col("id").alias("b")).distinct()
    links = stored(_confirmed(_close(pairs, nodes, percent), docs, words, percent), "links")
    apart = _still_apart(shared.select("key", "id"), smallest_reachable(links))
    across = _sharing_rare_shingles(docs, apart, words, percent)
    more = _confirmed(_close(across, nodes, percent), docs, words, percent)
    groups = smallest_reachable(links.union(more))

    found = signed.join(sets, "same", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    return found.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component"))


def first_of_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id."""
    found = near_duplicates(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null"), words, percent)
    key = unused_name(docs, "copy_of_another")
    copies = found.filter("id != component").select(F.col("id").alias(key))
    return docs.join(copies, F.col(id_col) == F.col(key), "left_anti")
