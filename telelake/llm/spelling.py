"""Spelling variants of words: which other words are one edit away, and which more frequent form each goes back to.

The vocabulary is sorted, so that words with a common beginning stand together. All queries of a task walk down these
beginnings at once. The row of the edit matrix that belongs to a beginning is worked out from that of the beginning one
letter shorter, once for the whole range of words that share it; only the three cells next to the diagonal can be within
one edit. Ranges whose row has no such cell are left out with all their words.

One edit leaves the first or the second half of a word intact. So a word is looked up only among words that share its first
half, and again, with all words reversed, among those that share its second half. Sorted words lie in blocks of limited
size, and each task compares words of one block with those of another: a beginning that very many words share is spread
over many tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.llm.frames import LOWER, runs, slices, stored, text_bytes

AT_ONCE = 2 << 20
BLOCK = 20_000
#: Words whose ranges are walked together.
WALKED = 1_024


def is_letter(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 texts belong to letters: A-Z, a-z, or U+00C0 to U+00FF, whose first byte is always C3."""
    small = data | 32
    inside = (small >= ord("a")) & (small <= ord("z")) & (data < 128) | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    return inside


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of letters in the texts of ``docs``, with A-Z in lower case, and how often each occurs (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", AT_ONCE):
                data, starts = text_bytes(part["text"])
                words = runs(LOWER[data], starts, is_letter(data))[1]
                n = np.bincount(words.indices.to_numpy(zero_copy_only=False), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.string()), pa.array(n, pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: np.ndarray, width: int) -> np.ndarray:
    """One row of code points for each word, filled up with zeros."""
    return np.ascontiguousarray(words.astype(f"<U{width}")).view(np.uint32).reshape(len(words), width)


def _shared(n):
    """How many letters a word of ``n`` letters has in common with each near word, at its beginning or at its end."""
    return (n - 1) // 2


def one_edit_apart(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (places in ``queries`` and in ``words``) that are one edit apart and share the first ``_shared`` letters.

    ``words`` are distinct and sorted by code point; both arrays hold strings.
    """
    width = max(np.char.str_len(queries).max(), np.char.str_len(words).max()) + 3
    sought, listed = _letters(queries, width), _letters(words, width)
    sought_n, listed_n = (sought > 0).sum(1), (listed > 0).sum(1)
    # how many letters each word shares with the one before; the last entry closes the last range
    common = np.r_[-1, np.logical_and.accumulate(listed[1:] == listed[:-1], axis=1).sum(1), -1]
    shared, found = _shared(sought_n), []
    row, low, high = (np.zeros(0, np.int64) for _ in range(3))
    cells = np.zeros((3, 0), np.int8)
    for depth in range(shared.min(), width - 2):
        # queries enter where their range starts, with no edit so far
        entering = np.flatnonzero(shared == depth)
        if len(entering):
            cut, begin = words.astype(f"<U{max(depth, 1)}"), queries[entering].astype(f"<U{max(depth, 1)}")
            first, last = (np.searchsorted(cut, begin, side) if depth else np.full(len(begin), end) for side, end in (("left", 0), ("right", len(words))))
            row, low, high = np.r_[row, entering], np.r_[low, first], np.r_[high, last]
            cells = np.hstack([cells, np.repeat(np.array([[1], [0], [1]], np.int8), len(entering), 1)])
            some = low < high
            row, low, high, cells = row[some], low[some], high[some], cells[:, some]
        # the first word of a range may end here
        beyond = sought_n[row] - depth + 1
        ends = listed_n[low] == depth if len(low) else np.zeros(0, bool)
        hit = np.flatnonzero(ends & (beyond >= 0) & (beyond <= 2))
        hit = hit[cells[beyond[hit], hit] == 1]
        found.append((row[hit], low[hit]))
        low = low + ends
        # split each range by the next letter
        starts = np.flatnonzero(common <= depth)
        child = np.searchsorted(starts, low)
        parts = np.searchsorted(starts, high) - child
        of = np.repeat(np.arange(len(row)), parts)
        child = child[of] + np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        row, low, high, (before, same, after) = row[of], starts[child], starts[child + 1], cells[:, of]
        letter = listed[low, depth]
        new_before = np.minimum(same + 1, before + (letter != sought[row, depth - 1])) if depth else same + 1
        new_same = np.minimum(np.minimum(after, new_before) + 1, same + (letter != sought[row, depth]))
        new_after = np.minimum(new_same + 1, after + (letter != sought[row, depth + 1]))
        cells = np.stack([new_before, new_same, new_after]).astype(np.int8)
        near = cells.min(0) <= 1
        row, low, high, cells = row[near], low[near], high[near], cells[:, near]
    return tuple(np.concatenate(part) for part in zip(*found))


def _near_in_block(queries: pd.DataFrame, words: pd.DataFrame, backwards: bool) -> pd.DataFrame:
    """For words of ``queries`` (asked, sought) with near words in a block (word, key, n): how many, and the most frequent."""
    words = words.sort_values("key")  # Python orders strings by code point
    # words of similar lengths are taken together, so that one very long word doesn't widen the matrices of all
    asked_n, words_n = queries["sought"].str.len(), words["key"].str.len()
    results = [pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})]
    for power in np.unique(np.log2(asked_n).astype(int)):
        own = queries[(asked_n >= 2**power) & (asked_n < 2 ** (power + 1))]
        others = words[(words_n >= 2**power - 1) & (words_n <= 2 ** (power + 1))]
        for at in range(0, len(own) if len(others) else 0, WALKED):
            asked = own.iloc[at : at + WALKED]
            row, place = one_edit_apart(asked["sought"].to_numpy(str), others["key"].to_numpy(str))
            pairs = pd.DataFrame({"word": asked["asked"].to_numpy()[row], "near": others["word"].to_numpy()[place], "n": others["n"].to_numpy()[place]})
            if backwards and len(pairs):
                # near words that share the first half too were found there
                a, b = (_letters(pairs[name].to_numpy(str), 2 ** (power + 1) + 1) for name in ("word", "near"))
                pairs = pairs[np.logical_and.accumulate(a == b, axis=1).sum(1) < _shared((a > 0).sum(1))]
            pairs = pairs.sort_values(["word", "n", "near"], ascending=[True, False, True])
            results.append(pairs.groupby("word", sort=False).agg(n_near=("near", "size"), form=("near", "first"), form_n=("n", "first")).reset_index())
    return pd.concat(results).astype({"word": object, "form": object})  # strings in several chunks can't be returned


def _near_words(words: DataFrame, blocks: int, backwards: bool) -> DataFrame:
    """For words (word, n) with near words that share their first half, or their second: word, n_near, form and form_n."""
    key = F.reverse("word") if backwards else F.col("word")
    ordered = stored(words.select("word", "n", key.alias("key")).repartitionByRange(blocks, "key").withColumn("block", F.spark_partition_id()), "sorted-words")
    # one row for each block of thousands of words
    bounds = ordered.groupBy("block").agg(F.min("key").alias("low")).orderBy("low").collect()
    lows, numbers = [row["low"] for row in bounds], [row["block"] for row in bounds]

    @F.pandas_udf("array<int>")
    def reached(keys: pd.Series) -> pd.Series:
        """Blocks with words that begin as each key does."""
        begins = [key[: _shared(len(key))] for key in keys]
        return pd.Series([numbers[max(bisect_right(lows, b) - 1, 0) : bisect_right(lows, b + "\U0010ffff")] for b in begins])

    asked = ordered.select(F.col("word").alias("asked"), F.col("key").alias("sought"), F.col("block").alias("of"), F.explode(reached("key")).alias("at"))
    asked = stored(asked, "asked-words")
    listed = ordered.join(asked.select(F.col("at").alias("block"), F.col("of").alias("asked_by")).distinct(), "block")
    return asked.groupBy("at", "of").cogroup(listed.groupBy("block", "asked_by")).applyInPandas(
        lambda queries, words: _near_in_block(queries, words, backwards), "word string, n_near long, form string, form_n long"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """For each word that has a form (word, form): the last form that is reached from it (word, root).

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so there are few.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if links.filter("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def variants(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times or more in the texts of ``docs``, with their variants.

    Two words are near if one letter is inserted, deleted or replaced between them. A word's ``form`` is its most frequent
    near word (ties: the first by code point), if that occurs at least twice as often, else null; its ``root`` is where
    following forms ends, or the word itself. Returns word, form, root, n, n_near (how many near words) and form_n. Only
    the text column is read; null and empty texts have no words, and repeated rows count each time. ``shortest`` is 3 or
    more.
    """
    words = stored(word_counts(docs).filter((F.char_length("word") >= shortest) & (F.col("n") >= least)), "words")
    blocks = max(1, -(-words.count() // BLOCK))
    near = _near_words(words, blocks, False).unionByName(_near_words(words, blocks, True))
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    joined = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    related = F.col("form_n") >= 2 * F.col("n")
    known = stored(joined.select(
        "word", F.when(related, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(related, F.col("form_n")).alias("form_n")
    ), "near-words")
    roots = _roots(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
