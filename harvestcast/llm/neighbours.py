"""Maximum inner product search over randomly rotated one-bit codes (Gao and Long, "RaBitQ", 2024).

Each vector is mean-centred, randomly rotated and quantised to its sign bits. These bits and three
scalars give an unbiased estimate of any inner product, with an error bound. A search estimates the score
of every row, and computes exact scores only for rows whose upper bound could place them in the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.llm.frames import materialise, workspace
from harvestcast.session import get_task_count

INDEX_SCHEMA = "vec_id long, embedding array<double>, code binary, scale double, spread double, offset double"
QUERY_CHUNK_SIZE = 64
BLOCK_BYTES = 128 * 2**20
MIN_BLOCK_ROWS = 8_192


@dataclass(frozen=True)
class Quantiser:
    """One-bit quantiser holding the mean vector and the random rotation rows that apply to a zero-padded vector."""

    centre: np.ndarray
    rotation: np.ndarray

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Stack vectors into a matrix, zero-padding or truncating them to the index dimension."""
        sizes = pc.list_value_length(vectors).to_numpy()
        padded = np.zeros((len(sizes), max(len(self.centre), sizes.max())))
        padded[np.arange(padded.shape[1]) < sizes[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return padded[:, : len(self.centre)]

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's distance from the centre and its rotated unit direction."""
        norms = np.linalg.norm(vectors - self.centre, axis=1)
        return (
            norms,
            (vectors - self.centre)
            / np.where(norms > 0, norms, 1)[:, None]
            @ self.rotation,
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the packed sign bits and the estimator's `scale`, standard error (`spread`) and centring `offset`."""
        num_bits = self.rotation.shape[1]
        for batch in batches:
            vectors = self.matrix(batch["embedding"])
            norms, directions = self.directions(vectors)
            code_cosine = np.clip(
                np.abs(directions).sum(axis=1) / np.sqrt(num_bits),
                1 / np.sqrt(num_bits),
                1,
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "embedding": batch["embedding"],
                    "code": pa.array(
                        map(bytes, np.packbits(directions > 0, axis=1)), pa.binary()
                    ),
                    "scale": norms / code_cosine / np.sqrt(num_bits),
                    "spread": norms
                    * np.sqrt((1 - code_cosine**2) / (num_bits - 1))
                    / code_cosine,
                    "offset": (vectors - self.centre) @ self.centre,
                }
            )


@dataclass(frozen=True)
class BinaryCodeIndex:
    """All valid vectors and their binary codes, materialised in shared storage."""

    quantiser: Quantiser
    rows: DataFrame
    size: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid (vec_id, embedding) rows, with embeddings cast to double precision.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vector = F.col("embedding")
    return (
        vectors.select(F.col("vec_id").cast("long"), vector.cast("array<double>"))
        .filter(F.col("vec_id").isNotNull())
        .filter(
            F.forall(vector, lambda x: F.abs(x) < float("inf"))
            & F.exists(vector, lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max(vector).alias("embedding"))
    )


def build_index(
    vectors: DataFrame, min_bits: int = 256, seed: int = 0
) -> BinaryCodeIndex:
    """Encode every valid vector, with one bit per dimension after padding to `min_bits`.

    The centre is the mean of the valid vectors. Shorter vectors are treated as zero-padded.
    """
    with workspace(vectors.sparkSession) as scratch:
        valid_vectors = scratch.table(filter_valid_vectors(vectors))
        by_dimension = valid_vectors.select(
            F.posexplode("embedding").alias("dimension", "value")
        ).groupBy("dimension")
        sums = sorted(
            by_dimension.agg(
                F.sum("value").alias("total"), F.count("*").alias("rows")
            ).collect()
        )
        size = sums[0].rows if sums else 0
        num_bits = 64 * ceil(max(min_bits, len(sums), 1) / 64)
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(sums)))
        )[0].T
        quantiser = Quantiser(np.array([row.total / size for row in sums]), rotation)
        return BinaryCodeIndex(
            quantiser,
            materialise(
                valid_vectors.mapInArrow(quantiser.encode, INDEX_SCHEMA), "bit-index"
            ),
            size,
        )


def find_nearest_neighbours(
    index: BinaryCodeIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top `k` rows by inner product: query_id, 1-based rank, vec_id and exact score.

    `queries` has vec_id and embedding, like the index; other columns are ignored. A query never matches
    the row with its own id, and invalid queries return no rows. Ties go to the smaller vec_id, and with
    fewer than `k` candidates all are returned. A row is pruned only if its estimate is more than
    `confidence` standard errors below the cutoff. An empty index or query set returns an empty result.

    Each index row is shuffled once, to the task for its block, and queries are replicated to every block.
    Blocks are hash-partitioned by id, so duplicate vectors do not cause skew. If `block_rows` is not set,
    blocks are sized to give each core one, up to 128 MB per block.
    """
    num_blocks = max(ceil(index.size / (block_rows or _default_block_rows(index))), 1)
    quantiser = index.quantiser

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, block_lane = None, None
        for lane, group in groupby(_split_batches_by_lane(batches), itemgetter(0)):
            if lane % 2 == 0:
                block, block_lane = (
                    pa.Table.from_batches(batch for _, batch in group).sort_by(
                        "vec_id"
                    ),
                    lane,
                )
            elif block_lane == lane - 1:
                yield from (
                    _search_block(block, query_batch, quantiser, k, confidence)
                    for _, query_batch in group
                )

    index_rows = index.rows.withColumn(
        "lane", 2 * F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    query_rows = filter_valid_vectors(queries).withColumn(
        "lane", F.explode(F.expr(f"sequence(1, {2 * num_blocks}, 2)"))
    )
    combined = index_rows.unionByName(query_rows, allowMissingColumns=True)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        combined.repartitionById(num_blocks, F.shiftright("lane", 1))
        .sortWithinPartitions("lane")
        .mapInArrow(search_partition, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def estimate_inner_products(
    quantiser: Quantiser, rows: pa.Table, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's estimated inner products with the rows and their standard errors, using only the codes."""
    packed = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(
        len(rows), -1
    )
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    scale, std_error, offset = (
        rows[name].to_numpy() for name in ("scale", "spread", "offset")
    )
    for start in range(0, len(queries), QUERY_CHUNK_SIZE):
        chunk = queries[start : start + QUERY_CHUNK_SIZE]
        norms, directions = quantiser.directions(chunk)
        for query, norm, dot_products in zip(
            chunk, norms, directions.astype(np.float32) @ signs.T, strict=True
        ):
            yield norm * scale * dot_products + offset + query @ quantiser.centre, norm * std_error


def _default_block_rows(index: BinaryCodeIndex) -> int:
    num_dimensions, num_bits = index.quantiser.rotation.shape
    rows_per_task = max(
        ceil(index.size / get_task_count(index.rows.sparkSession)), MIN_BLOCK_ROWS
    )
    return min(rows_per_task, BLOCK_BYTES // (8 * num_dimensions + 4 * num_bits))


def _split_batches_by_lane(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches by the `lane` sort key, which is 2n for block n's index rows and 2n + 1 for its queries."""
    for batch in batches:
        runs = pc.run_end_encode(batch["lane"])
        for lane, (start, end) in zip(
            runs.values.to_pylist(),
            pairwise([0, *runs.run_ends.to_pylist()]),
            strict=True,
        ):
            yield lane, batch[start:end]


def _search_block(
    block: pa.Table,
    query_batch: pa.RecordBatch,
    quantiser: Quantiser,
    k: int,
    confidence: float,
) -> pa.RecordBatch:
    ids = block["vec_id"].to_numpy()
    vectors = quantiser.matrix(block["embedding"])
    results = []
    queries = quantiser.matrix(query_batch["embedding"])
    estimates = estimate_inner_products(quantiser, block, queries)
    for query_id, query, (estimate, std_error) in zip(
        query_batch["vec_id"].to_numpy(), queries, estimates, strict=True
    ):
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > 2 * k:
            shortlist = candidates[
                np.argpartition(estimate[candidates], -2 * k)[-2 * k :]
            ]
            cutoff = np.sort(vectors[shortlist] @ query)[-k]
            upper_bound = estimate + confidence * std_error
            upper_bound[shortlist] = np.inf
            candidates = candidates[
                upper_bound[candidates] >= cutoff - 1e-9 * abs(cutoff)
            ]
        # Sum row by row so that identical vectors get identical scores regardless of their position.
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.record_batch(
        [np.concatenate(arrays) for arrays in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )
