"""Benchmark passages in training documents, found by spaced seeds and confirmed around each hit.

A seed is the hash of the words under a mask of ones in a window; words under its zeros are ignored. The first mask
ignores every third word, so that a passage with one changed word in ten still has windows whose change falls under a
zero. The second ignores five words in a row, for a phrase that was rewritten. Documents whose seeds meet those of an item
are then compared with it word by word. All steps are DataFrame operations; documents are never shuffled for the search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telelake.llm.frames import stored, unused_name
from telelake.session import checked_broadcast

MASKS = ("11011011011", "1111000001111")
#: So many words in a row must agree in at least ENOUGH places.
STRETCH = 13
ENOUGH = 10
#: If the items have no more than this many different words, windows with other words are passed over early.
MAX_WORDS = 20_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(hashes: Column) -> Column:
    """The seeds of all masks, with the place of each window; windows with a null under a one have none."""
    found = []
    for number, mask in enumerate(MASKS):
        places = [k for k, bit in enumerate(mask) if bit == "1"]
        windows = F.greatest(F.size(hashes) - len(mask) + 1, F.lit(0))
        at = F.slice(F.sequence(F.lit(0), F.size(hashes)), F.lit(1), windows)
        at = F.filter(at, lambda i: reduce(Column.__and__, (F.get(hashes, i + k).isNotNull() for k in places)))
        seed = lambda i: F.xxhash64(F.lit(number), *(F.get(hashes, i + k) for k in places))
        found.append(F.transform(at, lambda i: F.struct(i.alias("at"), seed(i).alias("seed"))))
    return F.concat(*found)


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents and items with a seed in common, and how far the item's first word is into the document."""
    hashed = lambda df, key: df.select(key, F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    of_items = hashed(items, "item")
    words = of_items.select(F.explode("hashes").alias("word")).distinct().limit(MAX_WORDS + 1).collect()
    seeds = checked_broadcast(stored(of_items.select("item", F.inline(_seeds(F.col("hashes")))), "item-seeds"))
    of_docs = hashed(docs, "id")
    if len(words) <= MAX_WORDS:
        known = [r["word"] for r in words]
        of_docs = of_docs.select("id", F.transform("hashes", lambda h: F.when(h.isin(known), h)).alias("hashes"))
    of_docs = of_docs.select("id", F.inline(_seeds(F.col("hashes"))))
    pairs = of_docs.join(seeds.withColumnRenamed("at", "item_at"), "seed")
    return pairs.select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with few words changed.

    ``docs`` has id and text, ``items`` has item and text. Returns one row for each document and item: id, item,
    shift (words before the item's start; negative if the document begins within it), n_equal (words of the item that
    stand in their place) and n_words (of the item). Null and empty texts match nothing, nor do items or documents
    shorter than the shortest mask.
    """
    hits = stored(_hits(docs, items), "seed-hits")
    item_words = items.select("item", _words(F.col("text")).alias("item_words"))
    texts = docs.select("id", "text").join(checked_broadcast(hits), "id").withColumn("words", _words(F.col("text")))
    pairs = texts.select("id", "item", "shift", "words").join(checked_broadcast(item_words), "item")
    place = F.sequence(F.lit(0), F.size("item_words") - 1)
    same = lambda j: F.coalesce(
        F.when(j + F.col("shift") >= 0, F.get("words", j + F.col("shift")) == F.get("item_words", j)), F.lit(False)
    ).cast("int")
    compared = pairs.select("id", "item", "shift", F.size("item_words").alias("n_words"), F.transform(place, same).alias("same"))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda a, b: a + b)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.size("same") - STRETCH + 1, F.lit(1))), lambda i: total(F.slice("same", i, STRETCH))))
    enough = best >= F.least(F.lit(ENOUGH), F.ceil(F.size("same") * (ENOUGH / STRETCH)))
    found = compared.filter(enough).select("id", "item", F.struct(total(F.col("same")).alias("n_equal"), "shift", "n_words").alias("match"))
    return found.groupBy("id", "item").agg(F.max("match").alias("match")).select("id", "item", "match.shift", "match.n_equal", "match.n_words")


def without_benchmark(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of ``items`` (item, text)."""
    found = contaminated(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), items)
    key = unused_name(docs, "holds_benchmark")
    leaks = checked_broadcast(stored(found.select(F.col("id").alias(key)).distinct(), "leaks"))
    return docs.join(leaks, F.col(id_col) == F.col(key), "left_anti")
