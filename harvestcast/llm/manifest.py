"""Merkle manifest of a corpus: a root hash that commits to every document, and an inclusion proof for each.

Each source has a tree over its documents, and the source subroots are the leaves of a top-level tree.
Trees are partitioned into aligned blocks, so a source of any size is distributed across tasks. A task appends
a block's leaves to an incremental Merkle tree, producing a partial proof for each leaf. Block roots are then
appended in the same way, and their proofs extend those of their leaves. Document text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.llm.frames import prepare_for_skew_join, materialise, workspace
from harvestcast.llm.witnesses import IncrementalMerkleTree
from harvestcast.operators.row_streams import RowIterator, map_partition_rows
from harvestcast.sources.files import Scratch

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = "array<struct<before: binary, after: binary>>"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Merkle tree settings.

    `arity` is the number of children per node. `block_height` is the number of levels a task builds
    at once, and does not affect any digest.
    """

    arity: int = 3
    block_height: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError("arity must be at least 2, and block_height at least 1")

    @property
    def block_size(self) -> int:
        return self.arity**self.block_height


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.coalesce(
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
        )
        for v in values
    )
    return F.sha2(F.concat(*length_prefixed), 256)


def _to_hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def format_proof_siblings(proof: Column | str = "proof") -> Column:
    """Concatenate a proof's sibling digests as hex, level by level and from left to right."""
    return F.array_join(
        F.transform(
            proof, lambda step: _to_hex(F.concat(step["before"], step["after"]))
        ),
        "",
    )


def compute_root_from_proof(leaf: Column, proof: Column | str = "proof") -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(
            F.concat(_to_hex(step["before"]), node, _to_hex(step["after"])), 256
        ),
    )


def _assign_positions(scratch: Scratch, nodes: DataFrame) -> tuple[DataFrame, int]:
    """Add `position` and tree `size` to (tree, label, digest) rows, and return them with the largest tree size.

    Each sorted range partition is numbered independently and then offset. Because of salting, even
    identical rows may land in different partitions.
    """
    sort_cols = ["tree", "label", "digest"]
    partitioned = nodes.withColumn("salt", F.spark_partition_id()).repartitionByRange(
        *sort_cols, "salt"
    )
    id_cols = F.spark_partition_id().alias(
        "stretch"
    ), F.monotonically_increasing_id().alias("place")
    with_ids = scratch.table(
        partitioned.sortWithinPartitions(*sort_cols).select(*sort_cols, *id_cols)
    )

    tree_window = Window.partitionBy("tree")
    partition_counts = with_ids.groupBy("tree", "stretch").agg(
        F.count("*").alias("count"), F.max("place").alias("last_place")
    )
    offset = (
        F.sum("count").over(tree_window.orderBy("stretch")) - 1 - F.col("last_place")
    )
    tree_size = F.sum("count").over(tree_window)
    offsets = scratch.table(
        partition_counts.select(
            "tree", "stretch", offset.alias("shift"), tree_size.alias("size")
        )
    )
    numbered = with_ids.join(offsets, ["tree", "stretch"]).selectExpr(
        *sort_cols, "place + shift AS position", "size"
    )
    return numbered, offsets.agg(F.max("size")).first()[0] or 0


def _append_blocks(nodes: DataFrame, shape: MerkleTreeConfig) -> DataFrame:
    """Add each node's `block`, the block root (`top`) and the node's `proof` up to that root."""
    blocks = nodes.withColumn("block", F.expr(f"position DIV {shape.block_size}"))

    def build_block_trees(rows: RowIterator) -> RowIterator:
        for (_, tree_size, _), block_rows in groupby(
            rows, itemgetter("tree", "size", "block")
        ):
            tree = IncrementalMerkleTree(shape.arity)
            rows_with_proofs = [
                row | {"proof": tree.append(row["digest"])} for row in block_rows
            ]
            block_root = tree.close(
                shape.block_height if tree_size > shape.block_size else 0
            )
            yield from (row | {"top": block_root} for row in rows_with_proofs)

    sorted_blocks = blocks.repartition("tree", "block").sortWithinPartitions(
        "tree", "position"
    )
    return map_partition_rows(
        sorted_blocks,
        build_block_trees,
        f"{blocks.schema.toNullable().toDDL()}, proof {PROOF_TYPE}, top binary",
    )


def _build_proofs(
    scratch: Scratch, nodes: DataFrame, max_tree_size: int, shape: MerkleTreeConfig
) -> DataFrame:
    """Add the tree root (`top`) and the `proof` up to that root to nodes with assigned positions."""
    return _extend_proofs(
        scratch, scratch.table(_append_blocks(nodes, shape)), max_tree_size, shape
    )


def _extend_proofs(
    scratch: Scratch,
    block_proofs: DataFrame,
    max_tree_size: int,
    shape: MerkleTreeConfig,
) -> DataFrame:
    """Extend block-level proofs to the tree root by recursively building proofs for the block roots."""
    block_size = shape.block_size
    if max_tree_size <= block_size:
        return block_proofs
    block_roots = block_proofs.filter(F.col("position") % block_size == 0).selectExpr(
        "tree",
        "top AS digest",
        "block AS position",
        f"(size + {block_size - 1}) DIV {block_size} AS size",
    )
    upper_proofs = _build_proofs(
        scratch, block_roots, (max_tree_size + block_size - 1) // block_size, shape
    )
    upper_proofs = upper_proofs.selectExpr(
        "tree", "position AS block", "proof AS rest", "top"
    )
    return (
        block_proofs.drop("top")
        .join(upper_proofs, ["tree", "block"])
        .withColumn("proof", F.concat("proof", "rest"))
        .drop("rest")
    )


def _source_tree_key() -> Column:
    """Return a non-null key for `source` that preserves its sort order."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    ).alias("tree")


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.select(_source_tree_key(), "doc_id", F.unhex(leaf_digest(fields))).toDF(
        "tree", "label", "digest"
    )


def _link_to_corpus_root(
    scratch: Scratch, leaf_proofs: DataFrame, shape: MerkleTreeConfig
) -> DataFrame:
    """Extend leaf proofs from their source subroots to the corpus root, and materialise the manifest."""
    subroots = leaf_proofs.filter("position = 0").selectExpr(
        "'' AS tree", "tree AS label", "top AS digest"
    )
    subroot_proofs = _build_proofs(
        scratch, *_assign_positions(scratch, subroots), shape
    )
    entries = leaf_proofs.join(
        subroot_proofs.selectExpr("label AS tree", "proof AS rest", "top AS root"),
        "tree",
    ).select(
        F.col("label").alias("doc_id"),
        F.expr("if(tree = '', NULL, substr(tree, 2)) AS source"),
        "position",
        _to_hex("digest").alias("leaf"),
        _to_hex("top").alias("subroot"),
        _to_hex("root").alias("root"),
        F.concat("proof", "rest").alias("proof"),
    )
    return materialise(entries, "manifest")


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Build a manifest with one row per document: doc_id, source, position, leaf, subroot, root and `proof`.

    Leaves are sorted by doc_id and subroots by source in byte order, both with nulls first. Ties on doc_id are
    broken by leaf digest, and each duplicate row gets its own leaf. An incomplete last group of siblings is
    hashed like any other, but the root of a single-node tree is the node itself. Null and empty texts hash
    differently, and long texts are never truncated. Columns outside `fields` are not hashed. Empty input
    returns an empty manifest.
    """
    with workspace(docs.sparkSession) as scratch:
        leaf_proofs = _build_proofs(
            scratch,
            *_assign_positions(scratch, scratch.table(_build_leaves(docs, fields))),
            shape,
        )
        return _link_to_corpus_root(scratch, leaf_proofs, shape)


def _truncate_proofs_to_subroots(
    manifest: DataFrame, shape: MerkleTreeConfig
) -> DataFrame:
    """Return the manifest's leaves with their proofs truncated at the source subroot."""
    n_sources = manifest.filter("position = 0").count()
    upper_levels = next(
        height for height in count() if shape.arity**height >= n_sources
    )
    return manifest.select(
        _source_tree_key(),
        F.col("doc_id").alias("label"),
        F.unhex("leaf").alias("digest"),
        "position",
        F.unhex("subroot").alias("top"),
        F.slice("proof", 1, F.size("proof") - upper_levels).alias("proof"),
    )


def _count_unchanged_leaves(
    existing_leaves: DataFrame,
    new_leaves: DataFrame,
    stale_keys: DataFrame,
    shape: MerkleTreeConfig,
) -> DataFrame:
    """For each changed tree, count the leaves in complete blocks before its first change, as `settled`."""
    keyed = existing_leaves.select("tree", "position", F.struct("label").alias("key"))
    min_new_keys = new_leaves.groupBy("tree").agg(
        F.min(F.struct("label")).alias("first_added")
    )
    preceding_leaves = keyed.join(
        prepare_for_skew_join(min_new_keys, "tree"), "tree"
    ).filter("key < first_added")
    candidate_positions = preceding_leaves.selectExpr(
        "tree", "position + 1 AS position"
    ).union(min_new_keys.selectExpr("tree", "0L"))
    insertions = candidate_positions.groupBy("tree").agg(
        F.max("position").alias("position")
    )
    changes = insertions.union(
        keyed.join(stale_keys, "key", "left_semi").select(insertions.columns)
    )
    return changes.groupBy("tree").agg(
        (F.min("position") - F.min("position") % shape.block_size).alias("settled")
    )


def _rebuild_changed_trees(
    scratch: Scratch,
    unchanged_leaves: DataFrame,
    tail_leaves: DataFrame,
    unchanged_counts: DataFrame,
    shape: MerkleTreeConfig,
) -> DataFrame:
    """Rebuild each tree by appending `tail_leaves` after `unchanged_leaves`, whose block-level proofs are reused."""
    numbered, _ = _assign_positions(scratch, tail_leaves)
    counts = unchanged_counts.join(tail_leaves.groupBy("tree").count(), "tree", "left")
    tree_sizes = scratch.table(
        counts.selectExpr("tree", "settled", "settled + coalesce(count, 0) AS size")
    )
    shifted_tail = (
        numbered.drop("size")
        .join(tree_sizes, "tree")
        .withColumn("position", F.expr("position + settled"))
    )

    block = F.expr(f"position DIV {shape.block_size}")
    truncated_proofs = unchanged_leaves.join(tree_sizes, "tree").withColumns(
        {"block": block, "proof": F.slice("proof", 1, shape.block_height)}
    )
    needs_block_root = (F.col("position") % shape.block_size == 0) | (
        F.col("size") == shape.block_size
    )
    reused_proofs = truncated_proofs.withColumn(
        "top",
        F.when(needs_block_root, F.unhex(compute_root_from_proof(_to_hex("digest")))),
    ).drop("settled")
    block_proofs = scratch.table(
        _append_blocks(shifted_tail.drop("settled"), shape).unionByName(reused_proofs)
    )
    return _extend_proofs(
        scratch, block_proofs, tree_sizes.agg(F.max("size")).first()[0] or 0, shape
    )


def update_manifest(
    manifest: DataFrame,
    docs: DataFrame,
    deleted_ids: DataFrame | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return the manifest with `deleted_ids` removed and `docs` upserted, replacing all entries with their doc_ids.

    Given the same `fields` and arity, the result equals a full rebuild from the updated corpus, but no existing
    text is read. Each source is rebuilt only from the block containing its first change, so appending documents
    with higher ids rebuilds at most one existing block. Earlier blocks reuse their proofs and cost one append each.
    Every entry is still rewritten, because its proof leads to a new root.

    Null ids are matched like any other id, unknown deleted ids are ignored, and an id in both `docs` and
    `deleted_ids` is upserted. Any input may be empty, including the manifest.
    """
    existing_leaves = _truncate_proofs_to_subroots(manifest, shape)
    key = F.struct("label").alias("key")
    with workspace(docs.sparkSession) as scratch:
        new_leaves = scratch.table(_build_leaves(docs, fields))
        changed_ids = (
            new_leaves.select("label")
            if deleted_ids is None
            else new_leaves.select("label").union(deleted_ids.select("doc_id"))
        )
        stale_keys = changed_ids.select(key).distinct()
        unchanged_counts = scratch.table(
            _count_unchanged_leaves(existing_leaves, new_leaves, stale_keys, shape)
        )
        changed_tree_leaves = existing_leaves.join(unchanged_counts, "tree")
        retained_tail = (
            changed_tree_leaves.filter("position >= settled")
            .select(*new_leaves.columns, key)
            .join(stale_keys, "key", "left_anti")
        )
        tail_leaves = scratch.table(
            retained_tail.select(new_leaves.columns).union(new_leaves)
        )
        rebuilt = _rebuild_changed_trees(
            scratch,
            changed_tree_leaves.filter("position < settled").drop("settled"),
            tail_leaves,
            unchanged_counts,
            shape,
        )
        leaf_proofs = rebuilt.select(existing_leaves.columns).unionByName(
            existing_leaves.join(unchanged_counts, "tree", "left_anti")
        )
        return _link_to_corpus_root(scratch, leaf_proofs, shape)


def diff_manifests(old_manifest: DataFrame, new_manifest: DataFrame) -> DataFrame:
    """Return one row per doc_id whose entries differ, with its `change`: added, removed or changed.

    Subroots are compared first, so leaves are only compared for sources that differ. An id that only gained
    entries, such as an extra duplicate, is reported as added, and one that only lost entries as removed.
    """

    def select_changed_source_entries(
        left_df: DataFrame, right_df: DataFrame, sign: int
    ) -> DataFrame:
        subroots = right_df.filter("position = 0").select(_source_tree_key(), "subroot")
        entries = left_df.select(
            _source_tree_key(), "subroot", "doc_id", "leaf", F.lit(sign).alias("sign")
        )
        return entries.join(subroots, subroots.columns, "left_anti")

    entries = select_changed_source_entries(old_manifest, new_manifest, -1).union(
        select_changed_source_entries(new_manifest, old_manifest, 1)
    )
    net_changes = (
        entries.groupBy("doc_id", "tree", "leaf")
        .agg(F.sum("sign").alias("gain"))
        .filter("gain <> 0")
    )
    change_type = (
        F.when(F.min("gain") > 0, "added")
        .when(F.max("gain") < 0, "removed")
        .otherwise("changed")
    )
    return net_changes.groupBy("doc_id").agg(change_type.alias("change"))


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return the manifest with `folded_root`, recomputed from each entry's document and proof, and a `verified` flag.

    If several documents share an entry's id, the one matching its leaf is used, falling back to the smallest
    leaf digest. An entry with no document has a null `folded_root` and fails verification.
    """
    key = F.struct("doc_id").alias("key")
    with workspace(docs.sparkSession) as scratch:
        doc_leaves = scratch.table(
            docs.select(key, leaf_digest(fields).alias("leaf")).distinct()
        )
        matches = (
            manifest.select(key, "leaf")
            .distinct()
            .join(
                doc_leaves.withColumn("same", F.col("leaf")).hint("merge"),
                ["key", "leaf"],
                "left",
            )
            .join(
                doc_leaves.groupBy("key")
                .agg(F.min("leaf").alias("other"))
                .hint("merge"),
                "key",
                "left",
            )
        )
        resolved_leaves = materialise(
            matches.select("key", "leaf", F.coalesce("same", "other").alias("shown")),
            "shown-leaves",
        )
    joined = manifest.withColumn("key", key).join(
        resolved_leaves.hint("merge"), ["key", "leaf"], "left"
    )
    recomputed = joined.select(
        *manifest.columns, compute_root_from_proof(F.col("shown")).alias("folded_root")
    )
    return recomputed.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def find_unlisted_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return the doc_id and leaf digest of every row added or changed since the manifest was built."""
    return docs.select("doc_id", leaf_digest(fields).alias("leaf")).join(
        manifest.select("leaf"), "leaf", "left_anti"
    )
