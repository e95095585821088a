"""Nearest vectors by inner product, through one-bit codes.

Vectors are rotated at random and kept as the signs of their components, with two numbers that
correct the estimate of an inner product and bound its error. Only vectors whose bound reaches
the nearest found so far are compared exactly. (The codes follow Gao and Long, RaBitQ.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.vectors import matrix, usable


def rotation(size: int, seed: int = 11) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, the factor that makes estimates unbiased, and the error per unit of
    query length and standard deviation."""
    size = vectors.shape[1]
    turned = vectors @ rotation(size)
    norm = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(1) / np.sqrt(size) / norm  # cosine between vector and code
    return np.packbits(turned > 0, axis=1), norm / fit, norm * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(size - 1, 1))


def nearest(vectors: DataFrame, queries: DataFrame, *, count: int = 20, deviations: float = 3.0,
            block_rows: int = 8192, block_queries: int = 4096) -> DataFrame:
    """The ``count`` vectors with the largest inner product for every query.

    Both inputs have the columns id and vector. Returns query_id, rank (from 1), vec_id and
    score, the inner product of the original vectors in double precision; equal scores go by
    smaller id. A row is never its own answer. Vectors that are null, zero or not finite take
    no part. An estimate may be ``deviations`` standard deviations off before a near vector is
    missed. Each block of queries meets each block of rows once, so that tasks have a fixed size.
    """
    rows = usable(vectors.select("id", "vector"))
    asked = usable(queries.select("id", "vector"))
    blocks = max(1, -(-rows.count() // block_rows))
    groups = max(1, -(-asked.count() // block_queries))
    id_type = vectors.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes, factor, error = encode(matrix(batch.vector))
                yield batch.assign(code=[c.tobytes() for c in codes], factor=factor, error=error)

    coded = rows.mapInPandas(index, f"id {id_type}, vector array<double>, code binary, factor double, error double")
    cell = lambda df, own, own_count, other, other_count: (
        df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            data, wanted, ids = matrix(rows.vector), matrix(asked.vector), rows.id.to_numpy()
            size = data.shape[1]
            bits = np.unpackbits(np.frombuffer(b"".join(rows.code), np.uint8).reshape(len(rows), -1), axis=1, count=size)
            signs = (bits.astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
            turned = (wanted @ rotation(size)).astype(np.float32)
            lengths = np.linalg.norm(wanted, axis=1)
            error, factor = rows.error.to_numpy(), rows.factor.to_numpy()
            for start in range(0, len(wanted), 256):
                estimates = (turned[start:start + 256] @ signs.T) * factor
                for estimate, query, query_id, length in zip(estimates, wanted[start:], asked.id[start:], lengths[start:]):
                    first = np.argpartition(-estimate, min(4 * count, len(ids) - 1))[:4 * count + 1]
                    first = first[ids[first] != query_id]
                    scores = np.sort((data[first] * query).sum(1))
                    bound = scores[-count] if len(scores) >= count else -np.inf
                    near = np.flatnonzero(estimate + deviations * length * error >= bound)
                    near = np.union1d(near[ids[near] != query_id], first)
                    scores = (data[near] * query).sum(1)
                    best = np.lexsort((ids[near], -scores))[:count]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["block", "query_block"]
    found = (cell(coded, "block", blocks, "query_block", groups).groupBy(*keys)
             .cogroup(cell(asked.select("id", F.col("vector").cast("array<double>")), "query_block", groups, "block", blocks).groupBy(*keys))
             .applyInPandas(search, f"query_id {id_type}, vec_id {id_type}, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 20 == 0))
