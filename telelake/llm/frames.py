"""Helpers that the corpus operators share: intermediate tables, bounded tables of counts and word splitting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.session import stored

__all__ = ["LOWER", "byte_set", "most_frequent", "runs", "slices", "split_words", "stored", "text_bytes", "unused_name"]


def split_words(texts: pa.Array, end: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lower-case A-Z and split every text at ASCII white space.

    Returns the number of words of each text, the words' codes in text order, and the distinct words
    that the codes point to. A null text has no words. With ``end``, each text gets one more, empty word.
    """
    # lower case first: that copies a slice of a larger array, which the cast would garble
    texts = pc.cast(pc.ascii_lower(pc.fill_null(texts, "")), pa.large_string())
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    of_text = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    if end:
        real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
        of_text = np.concatenate([of_text[real], np.arange(len(texts))])
        order = np.argsort(of_text, kind="stable")
        words = pc.dictionary_encode(pa.concat_arrays([flat.filter(pa.array(real)), pa.array([""] * len(texts), pa.large_string())]))
        codes = words.indices.to_numpy(zero_copy_only=False)[order]
        of_text = of_text[order]
    else:
        real = pc.not_equal(flat, "")
        of_text = of_text[real.to_numpy(zero_copy_only=False)]
        words = pc.dictionary_encode(flat.filter(real))
        codes = words.indices.to_numpy(zero_copy_only=False)
    return np.bincount(of_text, minlength=len(texts)), codes, words.dictionary


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while base in taken:
        base += "_"
    return base


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts; the last entry is the end."""
    texts = pc.cast(pc.fill_null(texts, ""), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def most_frequent(df: DataFrame, limit: int, count_col: str = "n") -> DataFrame:
    """``df`` if it has at most ``limit`` rows, else the rows whose count reaches the least power of two that makes it so."""
    sizes = dict(df.filter(F.col(count_col) > 0).groupBy(F.floor(F.log2(count_col)).alias("power")).count().collect())
    least = 0
    while sum(n for power, n in sizes.items() if power >= least) > limit:
        least += 1
    return df.filter(F.col(count_col) >= 2**least)


#: ASCII bytes with A-Z in lower case.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_set(characters: bytes) -> np.ndarray:
    """For each byte, whether ``characters`` holds it."""
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


def slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts in ``column`` have at most ``limit`` bytes together; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def runs(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Maximal runs of bytes where ``inside`` holds: where each begins in ``data``, and the runs as a dictionary of strings.

    ``starts`` are the starts of the texts, as ``text_bytes`` returns them; no run goes beyond its text.
    """
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(data)]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    kept = data[inside]
    offsets = np.r_[(np.cumsum(inside) - 1)[at], len(kept)].astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(kept)))
    return at, pc.dictionary_encode(words)
