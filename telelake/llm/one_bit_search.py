"""Approximate search for the largest inner products, on randomly rotated one-bit codes.

A vector's offset from a common centre is turned by a random rotation into at least ``LEAST_BITS`` dimensions, of which only
the signs are kept. From these bits and two numbers a vector, any inner product can be estimated without bias, and the
spread of that estimate is known. In each block of vectors, a query takes the exact product only of those whose estimate
could still lead to a place among its best ``k``.

Each query first searches one block alone. Its ``k``-th score there is a bound for the search of all blocks, so that little
is returned from any of them. Every query meets every vector's code; blocks and parts of queries have a fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.llm.frames import stored

#: The centre is the mean of a sample of this size; every vector is coded and searched.
SAMPLE = 10_000
LEAST_BITS = 512
#: How many standard deviations an estimate may be off before a vector is missed.
MARGIN = 2.5
BLOCK = 8_192
QUERY_PART = 4_096
#: Queries whose estimates are worked out together.
AT_ONCE = 256

RESULT = "query long, rank int, id long, score double"


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random matrix of shape (bits, dimensions) that keeps inner products."""
    bits = -(-max(dimensions, LEAST_BITS) // 8) * 8
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dimensions)))[0]


def encode(vectors: np.ndarray, centre: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of each vector's rotated offset, the scale of estimates from them and the spread of these for unit queries."""
    offset = (vectors - centre) @ turned.T
    length = np.linalg.norm(offset, axis=1)
    bits = offset.shape[1]
    # the cosine between an offset and its code
    cosine = np.divide(np.abs(offset).sum(1), length * np.sqrt(bits), out=np.ones(len(offset)), where=length > 0)
    spread = length * np.sqrt(np.maximum(1 - cosine**2, 0) / (bits - 1)) / cosine
    return np.packbits(offset > 0, axis=1), length / cosine / np.sqrt(bits), spread


def estimate(queries: np.ndarray, codes: np.ndarray, scale: np.ndarray, centre: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """Estimated inner products of all queries (rows) with all coded vectors (columns)."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return ((queries @ turned.T).astype(np.float32) @ signs.T) * scale + (queries @ centre)[:, None]


def _coded(vectors: DataFrame, centre: np.ndarray, turned: np.ndarray) -> DataFrame:
    schema = "id long, vector array<double>, code binary, scale double, spread double"

    def code(batches):
        for batch in batches:
            if batch.num_rows:
                bits, scale, spread = encode(_matrix(batch["vector"], batch.num_rows), centre, turned)
                packed = pa.array([row.tobytes() for row in bits], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], packed, pa.array(scale), pa.array(spread)], names=["id", "vector", "code", "scale", "spread"])

    return stored(vectors.select("id", "vector").mapInArrow(code, schema), "codes")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _searched(queries: DataFrame, coded: DataFrame, k: int, centre: np.ndarray, turned: np.ndarray) -> DataFrame:
    """The ``k`` best vectors of each block for the queries sent there, if they reach the query's ``least`` score.

    Both frames are dealt by block and part of the queries.
    """

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {"query": [], "id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            ids = vectors["id"].to_numpy()
            x = _matrix(vectors["vector"], len(ids))
            codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            scale, spread = vectors["scale"].to_numpy(), vectors["spread"].to_numpy()
            all_q, numbers, bounds = _matrix(queries["sought"], queries.num_rows), queries["query"].to_numpy(), queries["least"].to_numpy()
            for at in range(0, len(numbers), AT_ONCE):
                q, number, least = all_q[at : at + AT_ONCE], numbers[at : at + AT_ONCE], bounds[at : at + AT_ONCE]
                about = estimate(q, codes, scale, centre, turned)
                about[number[:, None] == ids] = -np.inf
                margin = MARGIN * np.linalg.norm(q, axis=1)[:, None] * spread + 1e-5 * np.abs(np.where(np.isfinite(about), about, 0))
                if len(ids) > k:
                    least = np.maximum(least, np.partition(about - margin, -k, 1)[:, -k])
                row, column = np.nonzero((about + margin >= least[:, None]) & np.isfinite(about))
                score = np.einsum("ij,ij->i", q[row], x[column])
                # best first within each query; ties to the smaller id
                order = np.lexsort((ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                keep = (place < k) & (score >= bounds[at : at + AT_ONCE][row])
                out["query"].append(number[row[keep]])
                out["id"].append(ids[column[keep]])
                out["score"].append(score[keep])
        kinds = {"query": np.int64, "id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.zeros(0, kinds[name]), *parts]) for name, parts in out.items()})

    return queries.groupBy("block", "part").cogroup(coded.groupBy("block", "part")).applyInArrow(search, "query long, id long, score double")


def usable(rows: DataFrame) -> DataFrame:
    """Rows (id, vector) as doubles, without vectors that are null, empty, all zero or hold a null, NaN or infinity."""
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    return rows.select("id", F.col("vector").cast("array<double>").alias("vector")).filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).filter(sound)


def most_similar(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """For each row for which ``is_query`` holds, the ``k`` other vectors with the largest inner product, nearly all of them found.

    ``vectors`` has id (long) and vector (numbers, all of one length); other columns are ignored. Returns query, rank (from
    1), id and score, the exact product; ties go to the smaller id. With fewer other vectors, all are returned. Unusable
    vectors neither search nor are found. Of rows with the same id, the one with the smallest vector counts.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors).groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select(F.posexplode("vector").alias("at", "x"))
    centre = np.array([row.x for row in sample.groupBy("at").agg(F.avg("x").alias("x")).orderBy("at").collect()])
    if not len(centre):
        return spark.createDataFrame([], RESULT)
    turned = rotation(len(centre))
    coded = _coded(rows, centre, turned)
    blocks = -(-coded.count() // BLOCK)
    coded = coded.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    queries = coded.filter(is_query).select(F.col("id").alias("query"), F.col("vector").alias("sought"))

    # the k-th score in one block is a bound for all
    once = queries.withColumn("least", F.lit(float("-inf"))).withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumn("part", F.lit(0))
    first = _searched(once, coded.withColumn("part", F.lit(0)), k, centre, turned)
    least = first.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    bounded = stored(queries.join(least, "query", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")))), "queries")

    parts = max(1, -(-bounded.count() // QUERY_PART))
    everywhere = bounded.withColumn("part", F.pmod(F.xxhash64("query", F.lit(1)), F.lit(parts)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = _searched(everywhere, coded.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), k, centre, turned)
    return _best(found, k).select("query", F.col("rank").cast("int").alias("rank"), "id", "score")
