"""Phrases whose words occur together more often than apart, from sorted streams of phrase counts.

Tasks count words and pairs of words by sorting, and triples of words only where both of their pairs may be frequent. What
is frequent enough is stored as one stream of counts. That stream is merged with itself in prefix order, where a phrase
meets the count of what it begins with, and in suffix order, where it meets the count of what it ends with; the same merges
tell each pair how often it goes on to the right or to the left. No table of counts is held in memory.

Whether a pair may be frequent is looked up in a bit table of fixed size. It holds every frequent pair, so no triple is lost;
once it fills up, more infrequent triples are counted in vain.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.llm.frames import LOWER, byte_set, runs, slices, stored, text_bytes

#: Bytes that end a piece of text, and those that only end a word.
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
GAPS = b"\x20\x09"
#: Bytes of text that a task counts at once.
AT_ONCE = 2 << 20
BITS = 1 << 27
PAIR_FACTOR = 40_503

_ENDS, _INSIDE = byte_set(PIECE_ENDS), ~byte_set(PIECE_ENDS + GAPS)


def piece_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words as codes, the piece that each stands in, and the distinct words that the codes point to."""
    data, starts = text_bytes(texts)
    data = LOWER[data]
    at, words = runs(data, starts, _INSIDE[data])
    piece = np.cumsum(_ENDS[data])[at] + np.searchsorted(starts, at, "right") if len(at) else at
    return words.indices.to_numpy(zero_copy_only=False).astype(np.int64), piece, words.dictionary


def _counted(docs: DataFrame, count: Callable[[np.ndarray, np.ndarray, pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]) -> DataFrame:
    """Sums, by language and phrase, of what ``count`` finds in slices of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", AT_ONCE):
                for lang in pc.unique(part["lang"]):
                    for phrases, n in count(*piece_words(part["text"].filter(pc.equal(part["lang"], lang)))):
                        langs = pa.repeat(lang, len(n)).cast(pa.string())
                        yield pa.RecordBatch.from_arrays([langs, phrases.cast(pa.string()), pa.array(n, pa.int64())], names=["lang", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _words_and_pairs(codes: np.ndarray, piece: np.ndarray, words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    yield pa.array([""]), np.array([len(codes)])
    yield words, np.bincount(codes, minlength=len(words))
    pairs, n = np.unique((codes[:-1] * len(words) + codes[1:])[piece[:-1] == piece[1:]], return_counts=True)
    yield from _joined(words, n, *np.divmod(pairs, max(len(words), 1)))


def _joined(words: pa.Array, n: np.ndarray, *codes: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of the words that ``codes`` name, in parts that strings of 32-bit offsets can hold."""
    for at in range(0, len(n), 1 << 20):
        yield pc.binary_join_element_wise(*(words.take(pa.array(c[at : at + (1 << 20)])) for c in codes), pa.scalar(" ", words.type)), n[at : at + (1 << 20)]


def _pair_bits(pairs: DataFrame) -> np.ndarray:
    """A table of ``BITS`` bits in which those of all given pairs are set."""
    first, second = (F.crc32(F.element_at("words", i)) for i in (1, 2))
    place = pairs.select(F.split("phrase", " ").alias("words")).select((F.pmod(first * PAIR_FACTOR + second, F.lit(BITS)) + 1).alias("place"))
    table = np.zeros(BITS // 8, np.uint8)
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    for row in parts.toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        table[(row["part"] - 1) * 4096 :][: len(own)] = own
    return table


def _triples(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Counts of all triples of words of which both pairs are among ``pairs``, and of a few others."""
    table = docs.sparkSession.sparkContext.broadcast(_pair_bits(pairs))

    def count(codes: np.ndarray, piece: np.ndarray, words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        if len(codes) < 3:
            return
        crc = np.fromiter((zlib.crc32(w.as_buffer()) for w in words), np.int64, len(words))[codes]
        place = (crc[:-1] * PAIR_FACTOR + crc[1:]) % BITS
        known = (table.value[place >> 3] >> (place & 7) & 1).astype(bool) & (piece[:-1] == piece[1:])
        at = np.flatnonzero(known[:-1] & known[1:])
        # number the pairs first, as three codes might not fit into 64 bits
        pairs, first = np.unique(codes[at] * len(words) + codes[at + 1], return_inverse=True)
        triples, n = np.unique(first * len(words) + codes[at + 2], return_counts=True)
        first, last = np.divmod(triples, len(words))
        yield from _joined(words, n, *np.divmod(pairs[first], len(words)), last)

    return _counted(docs, count)


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """By language: the number of words (lang, total), and phrases of one to three words that occur ``least`` times or more."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short = stored(_counted(docs, _words_and_pairs).filter((F.col("n") >= least) | (F.col("phrase") == "")), "phrase-counts")
    totals = short.filter("phrase = ''").select("lang", F.col("n").alias("total"))
    short = short.filter("phrase != ''")
    return totals, stored(short.unionByName(_triples(docs, short.filter("phrase like '% %'")).filter(F.col("n") >= least)), "phrase-counts")


def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two or three words whose parts occur together the most, for how often they occur.

    ``docs`` has lang (null counts as ``und``) and text; other columns are ignored, repeated rows count each time, and null
    or empty texts have no words. A phrase of ``a`` occurrences that is cut into parts of ``l`` and ``r`` scores
    floor(1,000,000 a² / (l r)), at its worst cut. Phrases are left out that occur within one and the same longer phrase at
    least ``share`` per cent of the time. Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    totals, counts = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).filter(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    phrases = phrases.select(
        "*",
        part(F.lit(1), F.lit(1)).alias("first"),
        part(F.lit(2), F.size("words") - 1).alias("rest"),
        part(F.lit(1), F.size("words") - 1).alias("begin"),
        part(F.size("words"), F.lit(1)).alias("last"),
    )

    def merged(rows: DataFrame, column: str) -> DataFrame:
        """``rows`` with the count of the phrase in ``column``, by merging two streams in the same order."""
        stream = counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(f"n_{column}")).hint("merge")
        return rows.join(stream, ["lang", column])

    longer = phrases.filter(F.size("words") > 2)
    around = longer.select("lang", F.col("begin").alias("phrase"), "a").unionByName(longer.select("lang", F.col("rest").alias("phrase"), "a"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    phrases = phrases.join(around.hint("merge"), ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    for column in ("first", "begin", "rest", "last"):
        phrases = merged(phrases, column)

    def score(left: str, right: str) -> F.Column:
        return F.expr(f"(cast(1000000 as decimal(7)) * (cast(a as decimal(15)) * cast(a as decimal(15)))) div (cast({left} as decimal(15)) * cast({right} as decimal(15)))")

    cuts = phrases.withColumn("early", score("n_first", "n_rest")).withColumn("late", score("n_begin", "n_last"))
    early = F.col("early") <= F.col("late")
    scored = cuts.select(
        "lang", "phrase", "a",
        F.when(early, F.col("n_first")).otherwise(F.col("n_begin")).alias("l"),
        F.when(early, F.col("n_rest")).otherwise(F.col("n_last")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
