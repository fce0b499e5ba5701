"""Nearest neighbours by cosine, with randomly rotated one-bit codes.

Every vector is scaled to length one, turned at random into a space of more dimensions, and reduced to the
packed signs of its components and one correction scalar, the inner product of the vector with its own code.
Queries are rounded to a few bit planes, so that counting common bits of packed words estimates an inner
product. The error has a known bound, in units of the spread that a random rotation gives. The best estimates
are compared with the original vectors first; from then on, only vectors whose upper bound reaches the k-th
best cosine found are.

Queries and vectors are cut into blocks, and each pair of blocks is one group of bounded size.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one group.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 8_192
#: Bound of the estimate's error, in standard deviations.
DEVIATIONS = 3.0
#: Bits of a code for each component of a vector, and bits to which a query's components are rounded.
BITS_EACH, PLANES = 4, 4
#: Queries whose estimates are held at a time, and pairs compared exactly at a time.
QUERIES_AT_ONCE, PAIRS_AT_ONCE = 16, 1 << 16


@lru_cache(maxsize=4)
def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random matrix with orthonormal rows, the same in every task; its width is a multiple of 64."""
    wide = -(-BITS_EACH * size // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((wide, size)))
    return (q * np.sign(np.diag(r))).T


def to_unit_range(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, which changes no cosine, so that squares neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the turned unit vectors, and each one's inner product with its own code."""
    turned = vectors @ rotation(vectors.shape[1])
    return packed(turned > 0), np.abs(turned).sum(1) / turned.shape[1] ** 0.5


def estimates(codes: np.ndarray, own: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The inner product of each unit query with each coded vector, estimated from the packed bits."""
    turned = queries @ rotation(queries.shape[1])
    low = turned.min(1, keepdims=True)
    step = np.maximum(turned.max(1, keepdims=True) - low, 1e-300) / (2**PLANES - 1)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    common = np.zeros((len(queries), len(codes)), np.float32)
    words, planes = np.ascontiguousarray(codes.T), [packed(levels >> plane & 1) for plane in range(PLANES)]
    for query, row in enumerate(common):
        for plane, bits in enumerate(planes):
            row += np.bitwise_count(words & bits[query][:, None]).sum(0, dtype=np.uint16) * np.float32(2**plane)
    common *= (2 * step).astype(np.float32)
    common += (2 * low * np.bitwise_count(codes).sum(1) - turned.sum(1, keepdims=True)).astype(np.float32)
    common /= (turned.shape[1] ** 0.5 * own).astype(np.float32)
    return common


def error_bounds(own: np.ndarray, bits: int) -> np.ndarray:
    """How far the estimates for each vector may be off."""
    return DEVIATIONS * np.sqrt(np.maximum(1 - own**2, 0)) / own / (bits - 1) ** 0.5


def products(queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The inner products of the given pairs."""
    cuts = range(0, len(rows), PAIRS_AT_ONCE)
    return np.concatenate([np.empty(0), *(np.einsum("ij,ij->i", queries[rows[i : i + PAIRS_AT_ONCE]], vectors[columns[i : i + PAIRS_AT_ONCE]]) for i in cuts)])


def candidates(codes: np.ndarray, own: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query, which of the unit vectors may be among its k nearest by the bounds of their estimates."""
    found = estimates(codes, own, queries)
    if len(codes) <= k:
        return np.ones(found.shape, bool)
    best = np.argpartition(found, -k, axis=1)[:, -k:]
    least = products(queries, vectors, np.repeat(np.arange(len(queries)), k), best.ravel()).reshape(-1, k).min(1)
    found += error_bounds(own, 64 * codes.shape[1]).astype(np.float32)
    return found >= (least[:, None] - 1e-5).astype(np.float32)


def usable(vector: str) -> Column:
    """Not null or zero, and without components that are null or not finite."""
    ordinary = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(ordinary & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest other vectors of each query row, by cosine in double precision; ties go to the smaller id.

    ``queries`` says which rows are queries. Vectors that are null, zero or hold null or non-finite
    components take no part, and vectors only meet those of their own length. A row never finds rows with
    its own id, and repeated rows count once. With k others or fewer, all are returned; other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable("v")).dropDuplicates(["id", "v"]).withColumn("size", F.size("v"))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    blocks, asking = 1 + counts.n // VECTOR_BLOCK, 1 + counts.asking // QUERY_BLOCK
    spread = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Of equal vectors, only the k + 1 smallest ids can be among a query's k nearest others.
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    found = rows.withColumn("first", first).where(F.col("first") <= k + 1).drop("first")
    found = found.withColumn("block", spread(blocks, 1)).withColumn("ask", every(asking))
    asked = rows.where("asks").withColumn("ask", spread(asking, 2)).withColumn("block", every(blocks))

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if vectors.empty or queries.empty:
            return nothing
        ids, asks = vectors["id"].to_numpy(), queries["id"].to_numpy()
        v, q = np.stack(vectors["v"].to_numpy()), np.stack(queries["v"].to_numpy())
        v, q = to_unit_range(v), to_unit_range(q)
        v_size, q_size = np.linalg.norm(v, axis=1), np.linalg.norm(q, axis=1)
        v_unit, q_unit = v / v_size[:, None], q / q_size[:, None]
        codes, own = encode(v_unit)
        parts = [nothing]
        for start in range(0, len(q), QUERIES_AT_ONCE):
            rows, columns = np.nonzero(candidates(codes, own, v_unit, q_unit[start : start + QUERIES_AT_ONCE], k + 1))
            rows += start
            other = asks[rows] != ids[columns]
            rows, columns = rows[other], columns[other]
            score = products(q, v, rows, columns) / (q_size[rows] * v_size[columns])
            order = np.lexsort((ids[columns], -score, rows))
            rows, columns, score = rows[order], columns[order], score[order]
            best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            parts.append(pd.DataFrame({"query_id": asks[rows[best]], "vec_id": ids[columns[best]], "score": score[best]}))
        return pd.concat(parts)

    groups = ["size", "block", "ask"]
    pairs = found.groupBy(groups).cogroup(asked.groupBy(groups)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
