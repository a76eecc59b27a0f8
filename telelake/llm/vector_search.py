"""Exact search for the largest inner products, with an index of distances to pivots.

Each vector is filed under its nearest pivot, in rings of growing distance to it. For a query q and a vector x in a ring
of pivot p, the triangle inequality gives |q - x| >= | |q - p| - |x - p| |, and so an upper bound of the inner product
(|q|^2 + |x|^2 - |q - x|^2) / 2 for the whole ring. A query first visits its most promising rings, which hold enough
vectors for its ``k`` results, and then only those rings whose bound reaches the ``k``-th score found so far.

The number of rings is fixed, so their summary is small at any size. Rings are stored in blocks of bounded size, queries
are packed into blocks too, and each pair of blocks is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.llm.frames import stored

#: Pivots are vectors of a sample of this size, each far from the ones before.
SAMPLE = 2_000
PIVOTS = 32
RINGS = 8
BLOCK = 4_096
QUERY_BLOCK = 1_024


def _pivots(sample: np.ndarray) -> np.ndarray:
    chosen = [0]
    distance = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(PIVOTS, len(sample)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def indexed(vectors: DataFrame) -> tuple[DataFrame, pd.DataFrame, np.ndarray]:
    """Vectors (id, vector) by ring and block; the summary of the rings; the pivots.

    Pivots and the limits between rings come from a sample, but every vector is filed.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    points = _matrix(sample["vector"])
    pivots = _pivots(points)
    near = _distances(points, pivots)
    limits = [np.quantile(d, np.arange(1, RINGS) / RINGS) if len(d) else np.zeros(RINGS - 1) for d in (near.min(1)[near.argmin(1) == p] for p in range(len(pivots)))]

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vector"])
                distance = _distances(x, pivots)
                pivot = distance.argmin(1)
                distance = distance[np.arange(len(x)), pivot]
                ring = [p * RINGS + int(np.searchsorted(limits[p], d)) for p, d in zip(pivot, distance)]
                yield batch.assign(ring=ring, distance=distance, norm=(x**2).sum(1))

    filed = stored(vectors.mapInPandas(file, "id long, vector array<long>, ring int, distance double, norm double"), "rings")
    rings = filed.groupBy("ring").agg(
        F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"), F.max("norm").alias("norm")
    ).toPandas()
    parts = vectors.sparkSession.createDataFrame([(int(r), -(-int(n) // BLOCK)) for r, n in zip(rings["ring"], rings["n"])], "ring int, parts int")
    blocks = filed.join(F.broadcast(parts), "ring").withColumn("block", F.pmod(F.xxhash64("id"), "parts"))
    return blocks.select("id", "vector", "ring", "block"), rings, pivots


def _bounds(queries: np.ndarray, rings: pd.DataFrame, pivots: np.ndarray) -> np.ndarray:
    """No vector of a ring has a larger inner product with the query than this."""
    distance = _distances(queries, pivots)[:, rings["ring"].to_numpy() // RINGS]
    apart = np.maximum(np.maximum(distance - rings["high"].to_numpy(), rings["low"].to_numpy() - distance), 0)
    return ((queries**2).sum(1)[:, None] + rings["norm"].to_numpy() - apart**2) / 2 * (1 + 1e-9) + 1


def _visited(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for each query (query, vector, ring) in each block of its rings."""
    packed = queries.withColumn("part", F.floor(F.row_number().over(Window.partitionBy("ring", F.pmod(F.xxhash64("query"), F.lit(16))).orderBy("query")) / QUERY_BLOCK))
    packed = packed.groupBy("ring", F.pmod(F.xxhash64("query"), F.lit(16)), "part").agg(F.collect_list(F.struct("query", "vector")).alias("queries"))
    stacked = blocks.groupBy("ring", "block").agg(F.collect_list(F.struct("id", "vector")).alias("vectors"))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for queries, vectors in zip(batch["queries"], batch["vectors"]):
                query, ids = (np.array([r[name] for r in rows]) for rows, name in ((queries, "query"), (vectors, "id")))
                q, x = (np.array([r["vector"] for r in rows], np.float64) for rows in (queries, vectors))
                scores = q @ x.T  # whole numbers below 2**53 are exact
                scores[query[:, None] == ids] = -np.inf
                for number, row in zip(query, scores):
                    if len(ids) > k:
                        least = np.partition(row, -k)[-k]
                        over, tied = np.flatnonzero(row > least), np.flatnonzero(row == least)
                        best = np.r_[over, tied[np.argsort(ids[tied])[: k - len(over)]]]
                    else:
                        best = np.arange(len(ids))
                    best = best[np.isfinite(row[best])]
                    yield pd.DataFrame({"query": number, "id": ids[best], "score": row[best].astype(np.int64)})

    pairs = packed.select("ring", "queries").join(stacked.select("ring", "vectors"), "ring")
    return pairs.select("queries", "vectors").mapInPandas(multiply, "query long, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, without the vector of its own id.

    Both frames have id (long) and vector (array<long>), all of one length, with sums of products below 2**53. Returns
    query, rank (from 1), id and score; ties go to the smaller id, and there are fewer rows if there are fewer vectors.
    """
    result = "query long, rank int, id long, score long"
    if vectors.isEmpty() or queries.isEmpty():
        return vectors.sparkSession.createDataFrame([], result)
    blocks, rings, pivots = indexed(vectors)

    def plan(first: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                bounds = _bounds(_matrix(batch["vector"]), rings, pivots)
                order = np.argsort(-bounds, 1)
                enough = np.cumsum(rings["n"].to_numpy()[order], 1) - rings["n"].to_numpy()[order] < k + 1
                visit = np.zeros(bounds.shape, bool)
                np.put_along_axis(visit, order, enough, 1)
                if not first:
                    visit = ~visit & (bounds >= batch["least"].to_numpy()[:, None])
                row, ring = np.nonzero(visit)
                yield pd.DataFrame({"query": batch["query"].to_numpy()[row], "vector": batch["vector"].to_numpy()[row], "ring": rings["ring"].to_numpy()[ring]})

        return run

    queries = queries.select(F.col("id").alias("query"), "vector")
    visits = "query long, vector array<long>, ring int"
    found = stored(_best(_visited(queries.mapInPandas(plan(True), visits), blocks, k), k).drop("rank"), "first-rings")
    least = found.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    open_ = queries.join(least, "query", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    more = _visited(open_.mapInPandas(plan(False), visits), blocks, k)
    return _best(found.unionByName(more), k).select("query", F.col("rank").cast("int").alias("rank"), "id", "score")
