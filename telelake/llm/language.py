"""Language identification with interpolated Kneser-Ney character models, one per language.

Words are reduced to their lower-case letters and padded with a space on each side; characters are predicted from
up to three before them. Each language's counts come from all its training texts. The models sit in sorted arrays of
n-grams (four characters in one 64-bit key) with a column for each language. A text gets the language with the lowest
cross-entropy per character. How far it is ahead of the next one is turned into a probability by a logistic curve,
fitted on texts that the models haven't learned from; below ``REJECT`` the answer is not to be relied on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.llm.frames import most_frequent, split_words, stored

ORDER = 4
DISCOUNT = 0.75
REJECT = 0.5
UNKNOWN = "und"
#: Most cells (n-grams times languages) of the models in a task's memory; if there are more, the rarest n-grams go.
MAX_CELLS = 8_000_000
#: One training text in so many is kept for the logistic curve, and no more than CALIBRATION of them are used.
KEPT_BACK = 20
CALIBRATION = 20_000
#: Words scored at a time.
CHUNK = 50_000


def letters_of_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Text number and code of every word that has letters, and the letters of each distinct word."""
    sizes, codes, words = split_words(texts)
    words = pc.utf8_lower(pc.replace_substring_regex(words, r"[^\p{L}]+", ""))
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    number = np.cumsum(real) - 1
    use = real[codes]
    return np.repeat(np.arange(len(texts)), sizes)[use], number[codes[use]], words.filter(pa.array(real)).to_pylist()


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the 4-grams that end at each letter and each closing space, and the word that each belongs to."""
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    stream = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    at, space = np.arange(len(stream)), stream == 32
    opening = np.maximum.accumulate(np.where(space, at, 0))
    room = at[1:] - opening[:-1]
    key = stream[1:].copy()
    for k in range(1, ORDER):
        inside = room >= k  # what lies before the opening space stays 0
        key[inside] |= stream[1:][inside.nonzero()[0] - k] << np.uint64(16 * k)
    return key, np.cumsum(space)[:-1] - 1


def _last(keys: np.ndarray, k: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * k) - 1)


@dataclass
class LanguageModels:
    """For each length k: sorted k-grams with their log-probability, and sorted contexts with what they leave to k - 1."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    log_p: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    log_rest: list[np.ndarray] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def of(cls, languages: list[str], keys: np.ndarray, counts: np.ndarray) -> LanguageModels:
        """``counts`` has a row for each 4-gram and a column for each language."""
        by_length = {ORDER: (keys, counts.astype(np.float64))}
        for k in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters before them
            longer, n = by_length[k + 1]
            found, at = np.unique(_last(longer, k), return_inverse=True)
            by_length[k] = found, np.stack([np.bincount(at, n[:, j] > 0, len(found)) for j in range(len(languages))], 1)
        models = cls(languages)
        for k in range(1, ORDER + 1):
            grams, n = by_length[k]
            order = np.argsort(grams)
            grams, n = grams[order], n[order]
            contexts, at = np.unique(grams >> np.uint64(16), return_inverse=True)
            sums = np.stack([np.bincount(at, n[:, j], len(contexts)) for j in range(len(languages))], 1)
            kinds = np.stack([np.bincount(at, n[:, j] > 0, len(contexts)) for j in range(len(languages))], 1)
            rest = np.where(sums > 0, DISCOUNT * kinds / np.maximum(sums, 1), 1)
            shorter = models.log_probability(grams, k - 1)
            own = np.maximum(n - DISCOUNT, 0) / np.maximum(sums, 1)[at]
            models.grams.append(grams)
            models.log_p.append(np.log(own + rest[at] * np.exp(shorter)).astype(np.float32))
            models.contexts.append(contexts)
            models.log_rest.append(np.log(rest).astype(np.float32))
        return models

    def log_probability(self, keys: np.ndarray, k: int = ORDER) -> np.ndarray:
        """log of the probability of each n-gram's last character, by language."""
        if k == 0:
            return np.full((len(keys), len(self.languages)), -np.log(65536.0))
        keys = _last(keys, k)
        grams, contexts = self.grams[k - 1], self.contexts[k - 1]
        out = np.zeros((len(keys), len(self.languages)))
        at = np.minimum(np.searchsorted(grams, keys), max(len(grams) - 1, 0))
        seen = grams[at] == keys if len(grams) else np.zeros(len(keys), bool)
        out[seen] = self.log_p[k - 1][at[seen]]
        new = keys[~seen]
        if len(new):
            out[~seen] = self.log_probability(new, k - 1)
            if len(contexts):
                context = new >> np.uint64(16)
                at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
                known = contexts[at] == context
                out[np.flatnonzero(~seen)[known]] += self.log_rest[k - 1][at[known]]
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and the number of characters."""
        text, code, words = letters_of_words(texts)
        sums, sizes = np.zeros((len(words), len(self.languages))), np.zeros(len(words))
        for begin in range(0, len(words), CHUNK):
            keys, word = _grams(words[begin : begin + CHUNK])
            log_p = self.log_probability(keys)
            n = min(CHUNK, len(words) - begin)
            sizes[begin : begin + n] = np.bincount(word, minlength=n)
            for j in range(len(self.languages)):
                sums[begin : begin + n, j] = np.bincount(word, log_p[:, j], n)
        n = np.bincount(text, sizes[code], len(texts))
        total = np.stack([np.bincount(text, sums[code, j], len(texts)) for j in range(len(self.languages))], 1)
        return -total / np.maximum(n, 1)[:, None], n

    def lead(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language of each text, its lead over the next one and the number of characters."""
        entropies, n = self.entropies(texts)
        best = entropies.argmin(1)
        ranked = np.sort(entropies, 1)
        ahead = ranked[:, 1] - ranked[:, 0] if len(self.languages) > 1 else np.ones(len(texts))
        return best, ahead * np.sqrt(n), n


def _curve(lead: np.ndarray, right: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from a lead to the chance of being right; targets are kept off 0 and 1."""
    target = np.where(right, (right.sum() + 1) / (right.sum() + 2), 1 / ((~right).sum() + 2))
    x, w = np.stack([lead, np.ones(len(lead))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fitted(docs: DataFrame) -> LanguageModels | None:
    """Models of all languages in ``lang``, from all rows of ``docs`` (text, lang); nulls in either teach nothing.

    Without any such row there are no models.
    """
    docs = docs.filter("text is not null and lang is not null").select("text", "lang")
    languages = [r["lang"] for r in docs.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return None
    names = [f"n{j}" for j in range(len(languages))]
    back = F.xxhash64("text") % KEPT_BACK == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, code, words = letters_of_words(batch["text"])
            language = pc.index_in(batch["lang"], value_set=pa.array(languages)).to_numpy()[text]
            times = [np.bincount(code[language == j], minlength=len(words)) for j in range(len(languages))]
            for begin in range(0, len(words), CHUNK):
                keys, word = _grams(words[begin : begin + CHUNK])
                keys, at = np.unique(keys, return_inverse=True)
                counts = [np.bincount(at, n[begin + word], len(keys)).astype(np.int64) for n in times]
                yield pa.record_batch([keys.view(np.int64), *counts], names=["gram", *names])

    counted = docs.filter(~back).mapInArrow(count, "gram long, " + ", ".join(f"{n} long" for n in names))
    grams = counted.groupBy("gram").agg(*(F.sum(n).alias(n) for n in names)).withColumn("n", sum(F.col(n) for n in names))
    grams = most_frequent(stored(grams, "character-grams"), MAX_CELLS // len(languages)).toArrow()
    models = LanguageModels.of(languages, grams["gram"].to_numpy().view(np.uint64), np.stack([grams[n].to_numpy() for n in names], 1))

    shared = docs.sparkSession.sparkContext.broadcast(models)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, lead, _ = shared.value.lead(batch["text"])
            truth = pc.index_in(batch["lang"], value_set=pa.array(languages)).to_numpy()
            yield pa.record_batch({"lead": lead, "right": pa.array(best == truth)})

    tested = docs.filter(back).limit(CALIBRATION).mapInArrow(test, "lead double, right boolean").toArrow()
    if len(tested):
        models.slope, models.offset = _curve(tested["lead"].to_numpy(), tested["right"].to_numpy())
    return models


def identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Language of each text: id, lang_pred, score (chance of being right) and reliable (score of ``REJECT`` or more).

    ``docs`` has id (long) and text. Null texts and those without a letter get ``und`` and 0,
    as do all texts without models.
    """
    if models is None:
        return docs.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("reliable"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = shared.value
            best, lead, n = models.lead(batch["text"])
            score = np.where(n > 0, 1 / (1 + np.exp(-np.clip(models.slope * lead + models.offset, -30, 30))), 0)
            names = np.where(n > 0, np.array(models.languages, object)[best], UNKNOWN)
            yield pa.record_batch({"id": batch["id"], "lang_pred": pa.array(names, pa.string()), "score": score, "reliable": pa.array(score >= REJECT)})

    return docs.select("id", "text").mapInArrow(run, "id long, lang_pred string, score double, reliable boolean")
