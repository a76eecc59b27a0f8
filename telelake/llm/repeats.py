"""Passages that occur earlier in the corpus: exact byte windows found by a depth-limited radix sort of suffixes.

Suffixes are ordered only through their first ``window`` bytes, in passes from the most significant digit on.
Suffixes that are alone under a digit leave, and those still equal after the last digit are the repeated windows.

* The first digit is ``DIGIT`` bytes long and read at anchors only: the smallest hash in each window picks its
  anchor, so equal windows have equal anchors, and about one suffix in forty is sorted.
* The second digit covers all bytes of the windows that share an anchor. Equal ones are repeated as a whole.
* Where only the first digit is equal, the third pass compares the windows one by one.

Within each batch of rows only the first copy of a digit goes on, so a passage that a third of all documents
hold reaches the shuffle once a batch, not once a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.llm.frames import stored, text_bytes, unused_name

DIGIT = 24
#: Bytes hashed at a time in a task.
CHUNK = 1 << 19
#: Largest number of spans that is broadcast; beyond it, texts and spans meet in a shuffle.
BROADCAST_SPANS = 2_000_000

_POSITION = np.uint64((1 << 28) - 1)
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _FACTOR, np.uint64), np.full(n, pow(_FACTOR, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class _Hasher:
    """Hashes of any byte ranges of one piece of data."""

    def __init__(self, data: np.ndarray, powers: tuple[np.ndarray, np.ndarray]):
        up, self.down = powers
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        return _mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])


def _anchors(data: np.ndarray, starts: np.ndarray, window: int, digit: int) -> tuple[np.ndarray, ...]:
    """Of each run of windows with one anchor: first window, number of windows, hash of the digit and of all bytes."""
    powers, found = _powers(CHUNK + window), []
    width = window - digit + 1
    for begin in range(0, len(data), CHUNK):
        hasher = _Hasher(data[begin : begin + CHUNK + window - 1], powers)
        digits = hasher.every(digit)
        least = (digits & ~_POSITION) | np.arange(len(digits), dtype=np.uint64)
        span = 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            span += step
        at = np.arange(min(CHUNK, len(least)))
        text = np.searchsorted(starts, at + begin, side="right") - 1 if len(at) else at
        at = at[at + begin + window <= starts[text + 1]] if len(at) else at
        anchor = (least[at] & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)][: len(at)])
        last = np.r_[first[1:], len(at)][: len(first)] - 1
        found.append((at[first] + begin, last - first + 1, digits[anchor[first]], hasher(at[first], at[last] + window)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros((4, 0), np.int64))


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in order of their start, joined where they touch."""
    if not len(start):
        return start, end
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    return start[first], reach[np.r_[first[1:], len(start)] - 1]


def _rows(ids: np.ndarray, starts: np.ndarray, at: np.ndarray, n: np.ndarray, key: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    """The first copy of each (key, whole) in the batch, and the ranges of the other copies as settled rows."""
    _, first, group = np.unique(whole, return_index=True, return_inverse=True)
    again = np.arange(len(whole)) != first[group]
    again &= key == key[first[group]]
    text = np.searchsorted(starts, at, side="right") - 1
    start, end = _merged(at[again], at[again] + n[again])
    of = np.searchsorted(starts, start, side="right") - 1
    keep = ~again
    as_long = lambda *x: pa.array(np.concatenate(x).view(np.int64))
    return pa.record_batch({
        "key": as_long(key[keep], _mixed(start.astype(np.uint64) * np.uint64(_FACTOR) + ids[of].view(np.uint64))),
        "whole": as_long(whole[keep], np.zeros(len(start), np.uint64)),
        "id": as_long(ids[text[keep]], ids[of]),
        "at": as_long(at[keep] - starts[text[keep]], start - starts[of]),
        "n": as_long(n[keep], end - start),
        "settled": pa.array(np.r_[np.zeros(keep.sum(), bool), np.ones(len(start), bool)]),
    })


_SCHEMA = "key long, whole long, id long, at long, n long, settled boolean"


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(pc.sort_indices(batch["id"]))


def _first_digits(window: int, digit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_in_order, batches):
            data, starts = text_bytes(batch["text"])
            at, n, key, whole = _anchors(data, starts, window, digit)
            yield _rows(batch["id"].to_numpy(), starts, at, n, key, whole)

    return run


def _single_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(CHUNK + 2 * window)
        for batch in map(_in_order, batches):
            data, starts = text_bytes(batch["text"])
            ranges = batch["spans"].flatten()
            at = ranges.field("at").to_numpy() + starts[pc.list_parent_indices(batch["spans"]).to_numpy()]
            n = ranges.field("n").to_numpy()
            order = np.argsort(at)
            at, n = at[order], n[order]
            at = np.repeat(at - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            found = []
            for begin in range(0, len(data), CHUNK):
                here = at[np.searchsorted(at, begin) : np.searchsorted(at, begin + CHUNK)] - begin
                if len(here):
                    hasher = _Hasher(data[begin : begin + CHUNK + window - 1], powers)
                    half = window // 2
                    found.append((hasher(here, here + window), hasher(here, here + half) >> np.uint64(32)))
            if found:
                whole, key = (np.concatenate(x) for x in zip(*found))
                # the whole window decides where a row goes; half of another hash guards against chance
                yield _rows(batch["id"].to_numpy(), starts, at, np.ones(len(at), np.int64), whole, whole ^ key)

    return run


def _near(df: DataFrame, n: int) -> DataFrame:
    return F.broadcast(df) if n <= BROADCAST_SPANS else df


def repeated_spans(docs: DataFrame, window: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges covered by a ``window``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same document. Returns one row for each
    document with such ranges: ``id`` and ``cuts``, an array of (start, end) in order, which don't touch. Null and
    short texts have none. Rows without an id are left out, as they have no place in the order.
    """
    if window < DIGIT + 8:
        raise ValueError(f"window must be at least {DIGIT + 8} bytes")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null and length(text) > 0")
    same = Window.partitionBy("key").orderBy("whole", "id", "at")
    first = (
        texts.mapInArrow(_first_digits(window, DIGIT), _SCHEMA)
        .withColumn("again", F.coalesce(F.lag("whole").over(same) == F.col("whole"), F.lit(False)))
        .withColumn("others", F.min("whole").over(Window.partitionBy("key")) != F.max("whole").over(Window.partitionBy("key")))
        .filter("settled or again or others")
        .select("id", "at", "n", (F.col("settled") | F.col("again")).alias("repeated"))
    )
    first = stored(first, "first-digits")
    open_spans = first.filter("not repeated").groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    n_open = first.filter("not repeated").count()
    last = (
        texts.join(_near(open_spans, n_open), "id")
        .mapInArrow(_single_windows(window), _SCHEMA)
        .withColumn("again", F.coalesce(F.lag("whole").over(same) == F.col("whole"), F.lit(False)))
        .filter("settled or again")
        .select("id", "at", "n")
    )
    ranges = first.filter("repeated").select("id", "at", "n").unionByName(last)
    ranges = ranges.select("id", F.col("at").alias("start"), (F.col("at") + F.col("n") - 1 + window).alias("end"))
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("opens", (F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int"))
        .withColumn("run", F.sum("opens").over(Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    )


def with_cuts(docs: DataFrame, cuts: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` with the array of each row's ranges, null if it has none, and the name of that column."""
    name, key = unused_name(docs, "cuts"), unused_name(docs, "cuts_of")
    n = cuts.agg(F.sum(F.size("cuts"))).first()[0] or 0
    cuts = _near(cuts.select(F.col("id").alias(key), F.col("cuts").alias(name)), n)
    return docs.join(cuts, F.col(id_col) == F.col(key), "left").drop(key), name


def remaining(data: bytes, cuts: list | None) -> bytes:
    """``data`` without the ranges."""
    kept, at = [], 0
    for cut in () if cuts is None else cuts:
        kept.append(data[at : cut["start"]])
        at = cut["end"]
    return b"".join([*kept, data[at:]])


def without_repeats(docs: DataFrame, window: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text; characters of which a cut left only a part go too.

    Null texts stay null, and rows whose whole text is repeated stay with an empty one.
    """
    cuts = stored(repeated_spans(docs, window, id_col, text_col), "cuts")
    joined, name = with_cuts(docs, cuts, id_col)

    @F.pandas_udf("string")
    def cut(texts, cuts):
        return texts.combine(cuts, lambda t, c: None if t is None else remaining(t.encode(), c).decode("utf-8", "ignore"))

    return joined.withColumn(text_col, F.when(F.col(name).isNull(), F.col(text_col)).otherwise(cut(text_col, name))).drop(name)
