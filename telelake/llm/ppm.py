"""Document likelihood by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts with the counts of the byte that follows. A context holds up to ``ORDER``
bytes and runs over spaces into the words before. To predict a byte, the model begins at the longest
context seen in training; where the byte never followed, it pays the escape probability (method C: as likely as
the number of different bytes seen there) and goes on to the next shorter context, where the bytes that the longer
one has already ruled out are excluded. Below the empty context all bytes left are equally likely.

Documents of different kinds, such as languages, have models of their own, and a text's likelihood is their mixture,
weighted by the words that each learned from. The text alone decides which of them explains it.

A text is a series of lower-cased words, each closed by a space, and one more space marks its end. What a byte adds to
the score depends on itself and the ``ORDER`` bytes before it only. So each distinct run of these bytes is scored once.
Texts are packed into blocks. A block sends its distinct runs and words, as compressed sorted arrays, to the tasks that hold
their part of the trie and of the vocabulary, and gets scores and counts back. The trie is never in one place: long
contexts are dealt by their last bytes, and only those of up to ``SHORT`` bytes are known to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.llm.frames import slices, split_words, stored, text_bytes

ORDER = 5
#: Contexts of up to so many bytes are known to every task; how many there can be doesn't depend on the corpus.
SHORT = 2
#: Bytes of text in a block, in a slice whose words are split together, and in a part whose runs are worked on at a time.
GROUP = 1 << 24
SLICE = 1 << 22
AT_ONCE = 1 << 20
#: Kinds of documents with fewer than one word in so many share a model.
MAX_KINDS = 15


@dataclass
class Trie:
    """Sorted arrays. A context holds its bytes, the last one lowest, its length from bit 48 and its model from bit 51.

    A node is a context, moved up by a byte, with the byte that follows.
    """

    nodes: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    ruled_out: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, counts: np.ndarray) -> Trie:
        order = np.argsort(nodes)
        nodes, counts = nodes[order], counts[order].astype(np.float64)
        contexts, first, at = np.unique(nodes >> 8, return_index=True, return_inverse=True)
        totals = np.bincount(at, counts, len(contexts))
        kinds = np.diff(np.r_[first, len(nodes)]).astype(np.float64)
        # what the next shorter context has counted for the bytes that follow this one
        length = nodes >> 56 & 7
        shorter = np.where(length > 0, _shorter(nodes >> 8, length) << 8 | nodes & 0xFF, -1)
        found, where = _find(nodes, shorter)
        ruled_out = np.bincount(at, np.where(found, counts[where], 0) if len(nodes) else None, len(contexts))
        return cls(nodes, counts, contexts, totals, kinds, ruled_out)

    def score(self, runs: np.ndarray, model: int) -> np.ndarray:
        """log10 of the probability of each run's last byte after the others under one of the models."""
        log_p = np.zeros(len(runs))
        open_, total_out, kinds_out = np.arange(len(runs)), np.zeros(len(runs)), np.zeros(len(runs))
        for k in range(ORDER, -1, -1):
            known, where = _find(self.contexts, _context(runs[open_], k, model))
            able, where = open_[known], where[known]
            if not len(able):
                continue
            total, kinds = self.totals[where] - total_out[able], self.kinds[where] - kinds_out[able]
            seen, node = _find(self.nodes, self.contexts[where] << 8 | runs[able] & 0xFF)
            whole = total + kinds
            part = np.where(seen, self.counts[node], kinds)
            log_p[able] += np.log10(np.where(kinds > 0, part, 1) / np.where(kinds > 0, whole, 1))
            total_out[able], kinds_out[able] = self.ruled_out[where], self.kinds[where]
            done = np.zeros(len(runs), bool)
            done[able[seen]] = True
            open_ = open_[~done[open_]]
        log_p[open_] -= np.log10(256 - kinds_out[open_])
        return log_p


def _context(runs: np.ndarray, length: int, model: np.ndarray | int) -> np.ndarray:
    return runs >> 8 & (1 << 8 * length) - 1 | length << 48 | model << 51


def _shorter(context: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The context without its first byte."""
    less = np.maximum(length - 1, 0)
    return (context & ((1 << 8 * less) - 1)) | less << 48 | context >> 51 << 51


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[at] == keys, at


def byte_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each byte of the texts with the ``ORDER`` before it, the last one lowest; zeros stand before a text.

    Yields the number of the first text of a part, the runs of the part's texts and where each text starts in them.
    """
    lower = pc.cast(pc.ascii_lower(pc.fill_null(texts, "")), pa.large_string())
    joined = pc.binary_join(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lower)), pa.scalar(" ", pa.large_string()))
    end = pc.cast(pc.if_else(pc.equal(joined, ""), " ", "  "), pa.large_string())
    data, starts = text_bytes(pc.binary_join_element_wise(joined, end, pa.scalar("", pa.large_string())))
    begin = 0
    while begin < len(texts):
        stop = max(begin + 1, int(np.searchsorted(starts, starts[begin] + AT_ONCE, side="right")) - 1)
        own = starts[begin : stop + 1] - starts[begin]
        place = np.arange(own[-1]) + ORDER * np.repeat(np.arange(1, stop - begin + 1), np.diff(own))
        stream = np.zeros(own[-1] + ORDER * (stop - begin), np.int64)
        stream[place] = data[starts[begin] : starts[stop]]
        runs = stream[place]
        for k in range(1, ORDER + 1):
            runs |= stream[place - k] << 8 * k
        yield begin, runs, own[:-1]
        begin = stop


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)


def trie_nodes(runs: np.ndarray, models: np.ndarray, counts: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of contexts of these lengths, and their counts."""
    found = [_summed(_context(runs, k, models) << 8 | runs & 0xFF, counts) for k in lengths]
    return np.concatenate([nodes for nodes, _ in found]), np.concatenate([n for _, n in found])


def packed(**columns: np.ndarray | pa.Array) -> bytes:
    """Columns of equal length as one compressed value."""
    batch = pa.record_batch(list(columns.values()), names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def _differences(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=0)


def _dealt(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts rows of one part together, and where each part starts in it; the last entry is the end."""
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def word_parts(words: pa.Array, parts: int) -> np.ndarray:
    """The part that each word belongs to, by a hash of its bytes."""
    data, starts = text_bytes(words)
    place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    factors = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * factors[place % 64])]
    return ((sums[starts[1:]] - sums[starts[:-1]] >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def words_of(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """What ``split_words`` returns for all texts with their ends, worked out in slices."""
    found = [split_words(part["text"], end=True) for part in slices(docs, "text", SLICE)]
    words = pc.dictionary_encode(pa.concat_arrays([words for _, _, words in found]))
    known, begin, codes = words.indices.to_numpy(), 0, []
    for _, own, distinct in found:
        codes.append(known[begin + own])
        begin += len(distinct)
    return np.concatenate([sizes for sizes, _, _ in found]), np.concatenate(codes), words.dictionary


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``GROUP`` bytes of text."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            own = pc.sum(pc.binary_length(part["text"])).as_py() or 0
            if held and size + own > GROUP:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
            held.append(part)
            size += own
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


BLOCKS = pa.schema(
    {
        "block": pa.int64(),
        "docs": pa.binary(),
        "learned": pa.list_(pa.int64()),
        "short": pa.binary(),
        "asked": pa.list_(pa.struct({"part": pa.int32(), "runs": pa.binary(), "words": pa.binary()})),
    }
)


def text_blocks(docs: DataFrame, models: int, blocks: int, parts: int) -> DataFrame:
    """The documents in blocks, each with the distinct runs and words that it has counted, dealt into ``parts``.

    Columns: block, docs (packed), learned (training tokens of each model), short (counts of runs of short contexts) and
    asked (part, runs, words).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, rows in enumerate(_gathered(batches)):
            model = pc.fill_null(rows["model"], -1).to_numpy().astype(np.int64)
            found, done = [], 0
            for part in slices(rows, "text", SLICE):
                own = []
                for begin, runs, starts in byte_runs(part["text"]):
                    of = model[done + begin : done + begin + len(starts)] + 1
                    own.append(np.unique(runs | np.repeat(of, np.diff(np.r_[starts, len(runs)])) << 48, return_counts=True))
                found.append(_summed(*(np.concatenate(x) for x in zip(*own))))
                done += len(part)
            keys, n = _summed(*(np.concatenate(x) for x in zip(*found)))
            taught = keys >> 48 > 0
            short, short_n = _summed(keys[taught] & (1 << 8 * (SHORT + 1)) - 1 | keys[taught] >> 48 << 48, n[taught])
            order, cuts = _dealt(((keys >> 8 & (1 << 8 * (SHORT + 1)) - 1) * 0x9E3779B1 >> 12) % parts, parts)
            keys, n = keys[order], n[order].astype(np.uint32)

            sizes, codes, words = words_of(rows)
            of = np.repeat(model, sizes)
            word_n = np.bincount(codes[of >= 0], minlength=len(words)).astype(np.uint32)
            order, word_cuts = _dealt(word_parts(words, parts), parts)
            words, word_n = words.take(pa.array(order)), word_n[order]
            asked = []
            for p in range(parts):
                own, at = slice(cuts[p], cuts[p + 1]), slice(word_cuts[p], word_cuts[p + 1])
                if own.start < own.stop or at.start < at.stop:
                    pieces = packed(key=_differences(keys[own]), n=n[own]), packed(word=words[at], n=word_n[at])
                    asked.append({"part": p, "runs": pieces[0], "words": pieces[1]})
            row = {
                "block": task << 32 | number,
                "docs": packed(id=rows["id"], text=rows["text"]),
                "learned": np.bincount(of[of >= 0], minlength=models).tolist(),
                "short": packed(key=short, n=short_n),
                "asked": asked,
            }
            yield pa.RecordBatch.from_pylist([row], schema=BLOCKS)

    schema = "block long, docs binary, learned array<long>, short binary, asked array<struct<part int, runs binary, words binary>>"
    return docs.select("id", "text", "model").coalesce(blocks).mapInArrow(pack, schema)


def short_contexts(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of contexts of up to ``SHORT`` bytes, from all training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(unpacked, batch["short"])

    counts = blocks.select("short").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, n = (counts[c].to_numpy().astype(np.int64) for c in ("key", "n"))
    return trie_nodes(keys & (1 << 48) - 1, (keys >> 48) - 1, n, range(SHORT + 1))


def word_totals(asked: DataFrame) -> DataFrame:
    """For each block and part, how often its words stand in all training texts.

    ``kinds`` is the number of different training words in the part, on one of its rows.
    """

    def count(rows: pa.Table) -> pa.Table:
        pieces = [unpacked(value) for value in rows["words"]]
        codes = pc.dictionary_encode(pa.concat_arrays([p["word"] for p in pieces])).indices.to_numpy()
        totals = np.bincount(codes, np.concatenate([p["n"].to_numpy() for p in pieces])).astype(np.int64)
        ends = np.cumsum([len(p) for p in pieces])
        answers = [packed(n=totals[own]) for own in np.split(codes, ends[:-1])]
        kinds = np.zeros(len(pieces), np.int64)
        kinds[0] = np.count_nonzero(totals)
        return pa.table({"block": rows["block"], "part": rows["part"], "words": pa.array(answers, pa.binary()), "kinds": kinds})

    return asked.select("block", "part", "words").groupBy("part").applyInArrow(count, "block long, part int, words binary, kinds long")


def run_scores(asked: DataFrame, short: tuple[np.ndarray, np.ndarray], models: int) -> DataFrame:
    """For each block and part, its distinct runs with their scores under each model.

    All runs whose contexts end in the same bytes are in one part, so it has all nodes of long contexts that they need.
    """
    known = asked.sparkSession.sparkContext.broadcast(short)

    def score(rows: pa.Table) -> pa.Table:
        pieces = [unpacked(value) for value in rows["runs"]]
        keys = [np.cumsum(p["key"].to_numpy()) for p in pieces]
        every, n = _summed(np.concatenate(keys), np.concatenate([p["n"].to_numpy() for p in pieces]))
        runs, model = every & (1 << 48) - 1, (every >> 48) - 1
        own = trie_nodes(runs[model >= 0], model[model >= 0], n[model >= 0], range(SHORT + 1, ORDER + 1))
        trie = Trie.of(*(np.concatenate(x) for x in zip(known.value, own)))
        runs = np.unique(runs)
        scores = [trie.score(runs, m).astype(np.float32) for m in range(models)]
        answers = []
        for wanted in keys:
            wanted = np.unique(wanted & (1 << 48) - 1)
            at = np.searchsorted(runs, wanted)
            answers.append(packed(run=_differences(wanted), **{f"s{m}": s[at] for m, s in enumerate(scores)}))
        return pa.table({"block": rows["block"], "part": rows["part"], "runs": pa.array(answers, pa.binary())})

    return asked.select("block", "part", "runs").groupBy("part").applyInArrow(score, "block long, part int, runs binary")


def block_sums(blocks: DataFrame, answers: DataFrame, models: int, parts: int) -> DataFrame:
    """Each document's tokens, known tokens, sum of log10(count + 0.5) and log10 likelihood under each model."""
    scores = [f"s{m}" for m in range(models)]

    def add(block: pa.Table, answers: pa.Table) -> pa.Table:
        docs = unpacked(block["docs"][0])
        found = [unpacked(value) for value in answers["runs"] if value.is_valid]
        known = np.concatenate([np.cumsum(f["run"].to_numpy()) for f in found])
        order = np.argsort(known)
        log_p = np.stack([np.concatenate([f[s].to_numpy() for f in found])[order] for s in scores], 1)
        known = known[order]
        sums, done = np.zeros((len(docs), models)), 0
        for part in slices(docs, "text", SLICE):
            for begin, runs, starts in byte_runs(part["text"]):
                runs, at = np.unique(runs, return_inverse=True)
                own = log_p[np.searchsorted(known, runs)]
                for m in range(models):
                    sums[done + begin : done + begin + len(starts), m] = np.add.reduceat(own[:, m][at], starts, dtype=np.float64)
            done += len(part)

        sizes, codes, words = words_of(docs)
        order, _ = _dealt(word_parts(words, parts), parts)
        counted = answers.filter(pc.is_valid(answers["words"])).sort_by("part")
        n = np.zeros(len(words))
        n[order] = np.concatenate([unpacked(value)["n"].to_numpy() for value in counted["words"]])
        of = np.repeat(np.arange(len(docs)), sizes)
        tokens = [sizes, np.bincount(of, n[codes] > 0, len(docs)).astype(np.int64), np.bincount(of, np.log10(n + 0.5)[codes], len(docs))]
        return pa.table([docs["id"], *tokens, *sums.T], names=["id", "n_tokens", "n_known", "base", *scores])

    schema = "id long, n_tokens long, n_known long, base double, " + ", ".join(f"{s} double" for s in scores)
    return blocks.select("block", "docs").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add, schema)


def with_models(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with ``model``, the number of the model that learns from the row (null without ``train``), and their number."""
    learned = docs.filter("train")
    sizes = learned.groupBy("kind").count()
    total = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    kinds = [r["kind"] for r in sizes.filter(F.col("kind").isNotNull() & (F.col("count") * MAX_KINDS > total)).orderBy("kind").collect()]
    model = F.lit(0)
    for number, kind in enumerate(kinds, 1):
        model = F.when(F.col("kind") == kind, number).otherwise(model)
    return docs.withColumn("model", F.when(F.col("train"), model).cast("int")), len(kinds) + 1


def scored_documents(docs: DataFrame) -> DataFrame:
    """Likelihood of each document under models of the rows with ``train``.

    ``docs`` has id (long), text, kind (string; null for none) and train (boolean); a null text counts as empty, and a
    repeated row is scored each time. Returns id, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (log10 under word frequencies with half a count added to each) and score (log10 under the
    mixture of PPM models). Without training rows all bytes are equally likely.
    """
    docs, models = with_models(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = size // GROUP + 1
    parts = number + 7
    blocks = stored(text_blocks(docs, models, number, parts), "text-blocks")
    learned = blocks.agg(*(F.coalesce(F.sum(F.col("learned")[m]), F.lit(0)) for m in range(models))).first()
    total = sum(learned)

    asked = blocks.select("block", F.explode("asked").alias("asked")).select("block", "asked.*")
    words = stored(word_totals(asked), "word-totals")
    kinds = words.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    answers = run_scores(asked, short_contexts(blocks), models).unionByName(words.drop("kinds"), allowMissingColumns=True)

    shares = [(f"s{m}", n / total) for m, n in enumerate(learned) if n] or [("s0", 1.0)]
    best = F.greatest(*(F.col(s) for s, _ in shares), F.lit(float("-inf")))
    mixed = best + F.log10(sum(F.pow(F.lit(10.0), F.col(s) - best) * share for s, share in shares))
    base = F.col("base") - F.col("n_tokens") * math.log10(total + 0.5 * (kinds + 1))
    return block_sums(blocks, answers, models, parts).select(
        "id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), mixed.alias("score")
    )
