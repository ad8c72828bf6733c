"""Group near-duplicate documents using SuperMinHash, LSH banding, exact verification and union-find.

Candidate pairs are never materialised, and bucket sizes are not capped:

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that share a band are assigned to the largest neighbouring bucket, their home bucket. Each home
   bucket is split into bounded blocks that all include its most central node. A task computes exact
   Jaccard similarities within a block and merges matching nodes. This resolves small clusters, and
   large dense ones in linear time.
3. Buckets whose members are still in different components, and have not been compared, are resolved by
   comparing pairs of blocks. Comparisons between nodes connected to the same centre are skipped, as are
   nodes with too many unique shingles to match anything. Only the remainder of a bucket then takes time
   quadratic in its number of blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestcast.llm.components import connected_components, update_roots, union_find
from harvestcast.llm.frames import (
    to_bytes_array,
    to_list_array,
    row_key,
    prepare_for_skew_join,
    materialise,
    make_batched_text_udf,
    text_or_empty,
    unique_column_name,
    workspace,
)
from harvestcast.llm.superminhash import (
    compute_band_keys,
    compute_intersection_sizes,
    hash_shingles,
    compute_signatures,
)
from harvestcast.sources.files import Scratch

# Minimum weight of a node, in shingles. This bounds both the node count and the shingle count of a block.
NODE_WEIGHT = 1_000
SHINGLES_PER_SHARD = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: documents match if the Jaccard similarity of their word shingles is at least `percent`.

    With the default bands, a pair at exactly 80 percent is missed about 3 times in a million; lower
    thresholds need fewer rows per band. `block_nodes` bounds how many nodes a task verifies at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    block_nodes: int = 400

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows, self.block_nodes) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and all sizes must be positive."
            )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        return [
            hash_shingles(text, self.shingle_words) for text in to_bytes_array(texts)
        ]

    def sketch(self, texts: pa.Array) -> list:
        shingle_sets = self.sets(texts)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, self.bands * self.band_rows), self.bands
        )
        node_ids = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return [
            [len(shingles) for shingles in shingle_sets],
            node_ids,
            to_list_array(list(band_keys)),
        ]

    def roots(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Cluster a block by exact similarity and return, for each text, the lowest index in its component."""
        shingle_sets = self.sets(texts)
        sizes = np.array([len(s) for s in shingle_sets])
        intersections = compute_intersection_sizes(shingle_sets)
        is_match = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        return union_find(len(shingle_sets), *np.nonzero(np.triu(is_match, 1)))

    def block_count(self) -> Column:
        weight = F.sum(F.greatest("n_shingles", F.lit(NODE_WEIGHT)))
        return F.least(F.ceil(weight / (self.block_nodes * NODE_WEIGHT)), F.count("*"))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with doc_id, n_shingles, component_id, kept and text_hash.

    `component_id` is the minimum id in the document's connected component, and `kept` is true when it
    equals `doc_id`. Only `doc_id` and `text` are read, and texts are never truncated.

    A text that is null or has no words has no shingles and matches nothing. Each row is evaluated on
    its own text, so duplicate rows get identical results. A null id is never the minimum: such a row is
    kept only if every id in its component is null. Empty input returns an empty result.
    """
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    sketch_udf = make_batched_text_udf(
        "n_shingles long, node binary, buckets array<long>", lambda: config.sketch
    )
    with workspace(docs.sparkSession) as scratch:
        sketches = scratch.table(
            texts.select("row", sketch_udf("text").alias("sketch")).select(
                "row", "sketch.*"
            )
        )
        nodes = scratch.table(
            sketches.filter(F.col("node").isNotNull())
            .groupBy("node")
            .agg(
                F.min("row.doc_id").alias("least_id"),
                F.min(F.struct("row", "n_shingles", "buckets")).alias("one"),
            )
            .select("node", "least_id", "one.*")
        )
        home_buckets = _assign_home_buckets(nodes, scratch).join(
            nodes.drop("buckets"), "node"
        )
        candidates = scratch.table(
            texts.join(home_buckets, "row").dropDuplicates(["row"])
        )
        clustered = scratch.table(_cluster_within_blocks(candidates, config))
        if (
            edges := _find_cross_block_edges(candidates, clustered, config, scratch)
        ) is not None:
            clustered = scratch.table(
                update_roots(
                    clustered.drop("buckets"), connected_components(edges, scratch)
                )
            )

        min_ids = clustered.groupBy("root").agg(F.min("least_id").alias("component_id"))
        components = clustered.join(prepare_for_skew_join(min_ids, "root"), "root")
        component_id = F.coalesce("component_id", "least_id", "row.doc_id")
        groups = (
            sketches.join(nodes.select("node", "least_id"), "node", "left")
            .join(components.select("node", "component_id"), "node", "left")
            .select(
                "row.doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("row.doc_id")).alias("kept"),
                "row.text_hash",
            )
        )
        return materialise(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each group, preserving all columns and dropping duplicate rows."""
    join_key = unique_column_name(docs, "_row")
    duplicates = find_near_duplicate_groups(docs, config).filter(~F.col("kept"))
    duplicate_keys = duplicates.select(F.struct("doc_id", "text_hash").alias(join_key))
    # Use the same key and type in both steps so that dropDuplicates reuses the join's partitioning.
    keyed_docs = docs.withColumn(
        join_key, row_key().cast(duplicate_keys.schema[join_key].dataType)
    )
    return (
        keyed_docs.join(duplicate_keys, join_key, "left_anti")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _assign_home_buckets(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the shared buckets, home bucket and centrality of each node that shares a band with another."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    members = scratch.table(
        node_buckets.join(
            prepare_for_skew_join(shared_buckets, "bucket").hint("shuffle_hash"),
            "bucket",
        )
        .groupBy("node")
        .agg(F.collect_list(F.struct("crowd", "bucket")).alias("shared"))
    ).select("node", F.array_max("shared").alias("largest"), F.inline("shared"))
    largest_neighbours = members.groupBy("bucket").agg(F.max("largest").alias("nearby"))
    return (
        members.join(prepare_for_skew_join(largest_neighbours, "bucket"), "bucket")
        .groupBy("node")
        .agg(
            F.max("nearby")["bucket"].alias("home"),
            F.sum("crowd").alias("centrality"),
            F.collect_list("bucket").alias("buckets"),
        )
    )


def _node_block_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("blocks"))


def _cluster_within_blocks(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each candidate a `block` and a `root` within it; `anchored` is true if that root is the centre."""
    home_buckets = candidates.groupBy("home").agg(
        config.block_count().alias("blocks"),
        F.max(F.struct("centrality", "node"))["node"].alias("centre"),
    )
    is_centre = F.col("node") == F.col("centre")
    block_ids = F.when(is_centre, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_node_block_id())
    )
    passthrough_cols = ["node", "least_id", "n_shingles", "buckets", "home", "block"]
    assigned = candidates.join(
        prepare_for_skew_join(home_buckets, "home"), "home"
    ).withColumn("block", F.explode(block_ids))

    def cluster_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_centre", "descending"), ("node", "ascending")])
        roots = config.roots(block["text"])
        clustered = block.select(passthrough_cols).append_column(
            "root", block["node"].take(roots)
        )
        centre_is_replica = block["block"][0].as_py() > 0
        return clustered.append_column("anchored", pa.array(roots == 0)).slice(
            int(centre_is_replica)
        )

    # Grouping directly by (home, block) would reuse the join's partitioning and keep a home bucket in one task.
    return (
        assigned.select(
            *passthrough_cols,
            "text",
            is_centre.alias("is_centre"),
            F.xxhash64("home", "block").alias("place"),
        )
        .groupBy("place")
        .applyInArrow(
            cluster_block,
            "node binary, least_id long, n_shingles long, buckets array<long>, home long, block long, "
            "root binary, anchored boolean",
        )
    )


def _find_cross_block_edges(
    candidates: DataFrame,
    clustered: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame | None:
    """Return root-to-root edges for matches that share a bucket but not a block, or None if nothing needs comparing."""
    block_key = F.xxhash64("home", "block").alias("place")
    members = clustered.select(
        "node", "root", block_key, F.explode("buckets").alias("bucket")
    )
    is_split = (F.min("root") != F.max("root")) & (F.min("place") != F.max("place"))
    split_buckets = prepare_for_skew_join(
        members.groupBy("bucket").agg(is_split.alias("apart")).filter("apart"), "bucket"
    )
    pending = scratch.table(
        members.join(split_buckets, "bucket", "left_semi")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    if pending.isEmpty():
        return None
    node_attrs = clustered.select(
        "node",
        "root",
        "anchored",
        "n_shingles",
        F.xxhash64("home", "anchored").alias("side"),
    )
    pending = scratch.table(
        pending.join(node_attrs, "node").join(candidates.select("node", "text"), "node")
    )
    matchable = pending.join(
        _find_unmatchable_nodes(pending, config), "node", "left_anti"
    )
    block_counts = matchable.groupBy("side").agg(config.block_count().alias("blocks"))
    matchable = scratch.table(
        matchable.join(prepare_for_skew_join(block_counts, "side"), "side")
    )

    node_buckets = matchable.select(
        "node", "side", "anchored", "blocks", F.explode("buckets").alias("bucket")
    )
    bucket_partners = node_buckets.select(
        "bucket", F.struct("side", "blocks").alias("partner")
    ).distinct()
    node_partners = (
        node_buckets.join(bucket_partners, "bucket")
        .filter((F.col("side") != F.col("partner.side")) | ~F.col("anchored"))
        .select("node", "partner")
        .distinct()
    )
    node_block = F.struct("side", _node_block_id().alias("block"))
    partner_block = F.struct(
        F.col("partner.side").alias("side"), F.col("partner_block").alias("block")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return pa.table(
            {
                "node": tile["root"],
                "other": tile["root"].take(config.roots(tile["text"])),
            }
        )

    return (
        matchable.join(node_partners, "node")
        .withColumn(
            "partner_block",
            F.explode(F.sequence(F.lit(0), F.col("partner.blocks") - 1)),
        )
        .select(
            F.xxhash64(
                F.least(node_block, partner_block),
                F.greatest(node_block, partner_block),
            ).alias("tile"),
            "root",
            "text",
        )
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "node binary, other binary")
        .filter(F.col("node") != F.col("other"))
    )


def _find_unmatchable_nodes(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes that cannot reach the threshold because too many of their shingles occur in no other node."""
    num_shards = nodes.agg(F.sum("n_shingles")).first()[0] // SHINGLES_PER_SHARD + 1

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = to_list_array(config.sets(batch["text"]))
            shingles = shingle_sets.values.to_numpy()
            row_indices = shingle_sets.value_parent_indices().to_numpy()
            shard_ids = ((shingles >> 32) * num_shards >> 32).astype(np.int64)
            starts = np.flatnonzero(
                np.diff(row_indices * num_shards + shard_ids, prepend=-1)
            )
            subsets = pa.ListArray.from_arrays(
                np.append(starts, len(shard_ids)).astype(np.int32),
                shingles.view(np.int64),
            )
            yield batch.select(["node", "n_shingles"]).take(
                row_indices[starts]
            ).append_column("shard", pa.array(shard_ids[starts])).append_column(
                "shingles", subsets
            )

    def count_unshared_shingles(shard: pa.Table) -> pa.Table:
        subsets = shard["shingles"].combine_chunks()
        _, inverse, counts = np.unique(
            subsets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        unshared = np.bincount(
            subsets.value_parent_indices().to_numpy()[counts[inverse] == 1],
            minlength=len(subsets),
        )
        return shard.select(["node", "n_shingles"]).append_column(
            "own", pa.array(unshared)
        )

    return (
        nodes.select("node", "n_shingles", "text")
        .mapInArrow(
            shard_shingles,
            "node binary, n_shingles long, shard long, shingles array<long>",
        )
        .groupBy("shard")
        .applyInArrow(count_unshared_shingles, "node binary, n_shingles long, own long")
        .groupBy("node")
        .agg(F.max("n_shingles").alias("size"), F.sum("own").alias("own"))
        .filter(100 * (F.col("size") - F.col("own")) < config.percent * F.col("size"))
    )
