"""Nearest neighbours by randomly rotated one-bit codes.

Every vector is taken relative to a centre, rotated at random and reduced to one
bit per dimension plus two correction scalars.  From the packed bits and the
scalars the inner product of a vector with a query is estimated with a known
error bound.  A query measures the true distance only to vectors whose lower
bound does not exceed the best distances found so far.

The query set meets all rows in blocks: a task gets one block of queries and one
block of rows, so neither side has to fit into a single task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
ROW_BLOCK = 8192
#: Width of the error bound in standard deviations of the estimate.
BOUND = 4.0
#: Rows that the centre is the mean of.
CENTRE_ROWS = 10_000


def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for the same arguments."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance to the centre, and inner product of code and unit vector."""
    off = (vectors - centre) @ turn
    length = np.linalg.norm(off, axis=1)
    fit = np.abs(off).sum(1) / np.maximum(length, 1e-300) / np.sqrt(off.shape[1])
    return np.packbits(off > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def distance_bounds(code, query: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distances of one query to the coded vectors, and how far they may be off."""
    bits, length, fit = code
    off = (query - centre) @ turn
    size, d = np.linalg.norm(off), len(off)
    signs = np.unpackbits(bits, axis=1, count=d).astype(np.float64) * 2 - 1
    inner = signs @ off / np.sqrt(d) / fit
    error = BOUND * size * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(1, d - 1))
    return length**2 + size**2 - 2 * length * inner, 2 * length * error


def nearest_in_block(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, centre: np.ndarray) -> list[tuple]:
    """``(query, vector, distance)`` of each query's ``k`` nearest rows, ties to the smaller id."""
    turn = rotation(rows.shape[1])
    code, found = encode(rows, centre, turn), []
    for query, own in zip(queries, query_ids, strict=True):
        estimate, error = distance_bounds(code, query, centre, turn)
        estimate[ids == own] = np.inf
        some = min(k, int(np.isfinite(estimate).sum()))
        if not some:
            continue
        first = np.argpartition(estimate, some - 1)[:some]
        worst = np.square(rows[first] - query).sum(1).max()
        near = np.flatnonzero(estimate - error <= worst * (1 + 1e-9))
        distance = np.sqrt(np.square(rows[near] - query).sum(1))
        order = np.lexsort((ids[near], distance))[:k]
        found += [(own, ids[near[i]], distance[i]) for i in order]
    return found


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` nearest rows of ``vectors``: ``query_id``, ``rank``, id and ``score``.

    ``score`` is the Euclidean distance of the original vectors in double
    precision; equal distances go to the smaller id.  A query never finds rows
    of its own id.  Vectors that are null, zero, or hold null or non-finite
    components take no part, and vectors only meet those of equal length.  A row
    that repeats another, id included, counts once.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        rows = rows.select(F.col(id_col).alias("id"), v.alias("v")).where("id is not null and size(v) > 0")
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return rows.where(fine).withColumn("size", F.size("v"))

    rows, asked = usable(vectors), usable(queries)
    sample = rows.orderBy(F.xxhash64("id")).limit(CENTRE_ROWS)
    parts = sample.select("size", F.posexplode("v")).groupBy("size", "pos").agg(F.avg("col").alias("mean")).collect()
    centres: dict[int, np.ndarray] = {r["size"]: np.zeros(r["size"]) for r in parts}
    for r in parts:
        centres[r["size"]][r["pos"]] = r["mean"]
    row_blocks = max(1, -(-rows.count() // ROW_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = rows.select("size", place(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"), "id", "v")
    right = asked.select("size", every(row_blocks).alias("row_block"), place(query_blocks).alias("query_block"), "id", "v")
    keys = ["size", "row_block", "query_block"]

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            block, wanted = block.drop_duplicates("id"), wanted.drop_duplicates("id")
            data, asks = np.stack(block["v"].to_numpy()), np.stack(wanted["v"].to_numpy())
            centre = centres.get(data.shape[1], np.zeros(data.shape[1]))
            found = nearest_in_block(data, block["id"].to_numpy(), asks, wanted["id"].to_numpy(), k, centre)
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")).alias("rank")
    return found.select("query_id", rank, F.col("id").alias(id_col), "score").where(F.col("rank") <= k)
