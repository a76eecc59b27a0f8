"""Document quality from the text and from the site it comes from, by hierarchical empirical Bayes.

The text gives a chance of being poor (odd signs, capitals, tables, repeated words) and one of being toxic (words that
mark toxic documents, each with the log-odds that it adds). Both are learned from at most ``SAMPLE`` labelled rows, chosen by a hash. All documents are then
scored, and the mean chance of each host and of each path below it is drawn towards the level above, the more so the fewer
documents it has. How strongly follows from how much hosts, and paths within hosts, really differ. A document's own odds
are multiplied by what its path adds to the odds of the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telelake.llm.frames import slices, split_words, stored, unused_name
from telelake.llm.language import letters_of_words

#: Labelled rows that the text classifier learns from, at most.
SAMPLE = 10_000
#: Labelled texts whose features are worked out together, to save memory.
AT_ONCE = 500
#: Bytes of text whose features are worked out together when documents are scored.
BYTES_AT_ONCE = 2 << 20
#: A word marks toxic documents if it stands in at least so many of them, and rarely in others.
SUPPORT = 5
PURITY = 0.9
#: Parts of the labelled texts; what marks are worth is learned on each part with the marks of the others.
FOLDS = 5
REJECT = 0.5
#: Odds from the text alone are kept within this chance of 0 and 1.
EDGE = 1e-4


def text_features(texts: pa.Array) -> np.ndarray:
    """Runs of signs, runs of capitals, bars, repeats of the word before and distinct words, each per word."""
    texts = pc.fill_null(texts, "")
    sizes, codes, _ = split_words(texts)
    of = np.repeat(np.arange(len(texts)), sizes)
    n = np.maximum(sizes, 1)
    again = (codes[1:] == codes[:-1]) & (of[1:] == of[:-1])
    width = int(codes.max()) + 1 if len(codes) else 1
    kinds = np.bincount(np.unique(of * width + codes) // width, minlength=len(texts))
    count = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    columns = [
        count(r"[^\p{L}\p{N}\s]{2,}") / n,
        count(r"\p{Lu}{2,}") / n,
        pc.count_substring(texts, "|").to_numpy(zero_copy_only=False) / n,
        np.bincount(of[1:][again], minlength=len(texts)) / n,
        kinds / np.sqrt(n * np.maximum(kinds, 1)),
        1 / n,
    ]
    return np.sqrt(np.stack(columns, 1))


@dataclass
class TextClassifier:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    marks: pa.Array
    mark_weights: np.ndarray
    toxic_curve: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, poor: np.ndarray, toxic: np.ndarray) -> TextClassifier:
        x = np.concatenate([text_features(texts.slice(i, AT_ONCE)) for i in range(0, len(texts), AT_ONCE)])
        mean, scale = x.mean(0), x.std(0) + 1e-6
        weights = _logistic(np.c_[(x - mean) / scale, np.ones(len(x))], poor, 1.0)
        marks, mark_weights, unseen = _marks(texts, toxic)
        return cls(mean, scale, weights, marks, mark_weights, _logistic(np.c_[unseen, np.ones(len(x))], toxic, 0.01))

    def chance(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is poor or toxic."""
        x = np.c_[(text_features(texts) - self.mean) / self.scale, np.ones(len(texts))]
        good = 1 / (1 + np.exp(np.clip(x @ self.weights, -30, 30)))
        text, mark = _marks_of_texts(texts, self.marks)
        slope, offset = self.toxic_curve
        odds = np.exp(np.clip(slope * np.bincount(text, self.mark_weights[mark], len(texts)) + offset, -30, 30))
        return 1 - good / (1 + odds)


def _logistic(x: np.ndarray, target: np.ndarray, pull: float) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, with a weak pull to 0."""
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + pull * np.eye(len(w)), x.T @ (target - p) - pull * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _words_of_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text number and code of each distinct word of each text, and the words."""
    text, code, letters = letters_of_words(texts)
    words = pa.array(letters, pa.string()).dictionary_encode()  # the same letters come with different signs
    width = max(len(words.dictionary), 1)
    text, code = np.divmod(np.unique(text * width + words.indices.to_numpy()[code]), width)
    return text, code, words.dictionary


def _marks_of_texts(texts: pa.Array, marks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and mark number of each distinct mark of each text."""
    text, code, words = _words_of_texts(texts)
    mark = pc.fill_null(pc.index_in(words, value_set=marks), -1).to_numpy(zero_copy_only=False)[code]
    return text[mark >= 0], mark[mark >= 0]


def _marks(texts: pa.Array, toxic: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words that tell toxic texts from others, and the log-odds that each adds.

    The third array has the sum over each text's marks as if the text were new: by the marks of the other folds.
    """
    _, code, words = _words_of_texts(texts.filter(pa.array(toxic == 1)))
    words = words.filter(pa.array(np.bincount(code, minlength=len(words)) >= SUPPORT))
    parts = [_marks_of_texts(texts.slice(i, AT_ONCE), words) for i in range(0, len(texts), AT_ONCE)]
    text = np.concatenate([part[0] + i * AT_ONCE for i, part in enumerate(parts)])
    word = np.concatenate([part[1] for part in parts])
    fold = np.array([zlib.crc32(t.as_py().encode()) % FOLDS for t in texts])  # copies of a text share a fold

    def weights(learned: np.ndarray) -> np.ndarray:
        """Log-odds of each word by the ``learned`` texts, 0 for those that don't tell."""
        n_toxic, n_others = (np.bincount(word[(learned & (toxic == t))[text]], minlength=len(words)) for t in (1, 0))
        telling = (n_toxic >= SUPPORT) & (n_toxic >= PURITY * (n_toxic + n_others + 0.5))
        odds = (n_toxic + 0.5) / (n_others + 0.5) * (learned & (toxic == 0)).sum() / max((learned & (toxic == 1)).sum(), 1)
        return np.where(telling, np.log(np.maximum(odds, 1)), 0)

    unseen = np.zeros(len(texts))
    for k in range(FOLDS):
        unseen += np.where(fold == k, np.bincount(text, weights(fold != k)[word], len(texts)), 0)
    found = weights(np.ones(len(texts), bool))
    return words.filter(pa.array(found > 0)), found[found > 0], unseen


def fitted(docs: DataFrame, labels: DataFrame) -> TextClassifier | None:
    """The text classifier, from ``docs`` (id, text) and ``labels`` (id, quality, toxic). Rows with a null label teach nothing.

    Without labelled texts there is no classifier.
    """
    sample = labels.filter("id is not null and quality is not null and toxic is not null").orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    rows = docs.join(F.broadcast(sample), "id").filter("text is not null").select("text", "quality", "toxic").toArrow()
    if not len(rows):
        return None
    poor = 1 - np.clip(rows["quality"].to_numpy(), 0, 1)
    return TextClassifier.of(rows["text"].combine_chunks(), poor, np.clip(rows["toxic"].to_numpy(), 0, 1))


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - EDGE)), F.lit(EDGE))
    return F.log(p / (1 - p))


def _strength(level: DataFrame, mean: Column) -> float:
    """Documents that the level above counts for: few if the groups differ by more than chance, many if they don't."""
    spread, noise, total = level.agg(
        F.sum(F.col("n") * F.pow(F.col("sum") / F.col("n") - mean, 2)), F.sum(mean * (1 - mean)), F.sum("n")
    ).first()
    if not total:
        return 1.0
    real = max((spread - noise) / total, 1e-6)
    return min(max(noise / level.count() / real, 1.0), 1e6)


def scored(docs: DataFrame, model: TextClassifier | None) -> DataFrame:
    """Chance that each document is to be rejected.

    ``docs`` has id, text, host and path. Returns id, text_chance (from the text alone), site_chance (of its path) and
    chance (of both). Null hosts and paths are groups of their own; a null or empty text is judged as a text without words.
    Without a classifier nothing speaks against any document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BYTES_AT_ONCE):
                chance = pa.array(shared.value.chance(part["text"]) if shared.value else np.zeros(len(part)))
                yield pa.record_batch({"id": part["id"], "host": part["host"], "path": part["path"], "text_chance": chance})

    texts = docs.select("id", "text", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    rows = stored(texts.mapInArrow(run, "id long, host string, path string, text_chance double"), "text-chances")
    paths = stored(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_chance").alias("sum")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    n, total = hosts.agg(F.sum("n"), F.sum("sum")).first()
    overall = F.lit(total / n if n else 0.5)
    pull = _strength(hosts, overall)
    hosts = hosts.select("host", ((F.col("sum") + pull * overall) / (F.col("n") + pull)).alias("host_chance"))
    paths = paths.join(hosts, "host")
    pull = _strength(paths, F.col("host_chance"))
    paths = paths.select("host", "path", ((F.col("sum") + pull * F.col("host_chance")) / (F.col("n") + pull)).alias("site_chance"))
    odds = _logit(F.col("text_chance")) + _logit(F.col("site_chance")) - _logit(overall)
    return rows.join(paths, ["host", "path"]).select("id", "text_chance", "site_chance", (1 / (1 + F.exp(-odds))).alias("chance"))


def without_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """``docs`` without those whose chance of being poor or toxic is ``REJECT`` or more."""
    columns = [F.col(c).alias(name) for c, name in ((id_col, "id"), (text_col, "text"), (host_col, "host"), (path_col, "path"))]
    rows = docs.select(*columns)
    key = unused_name(docs, "rejected")
    rejected = scored(rows, fitted(rows, labels)).filter(F.col("chance") >= REJECT).select(F.col("id").alias(key))
    return docs.join(rejected, F.col(id_col) == F.col(key), "left_anti")
