"""Test that manifests match a reference Merkle tree and detect every document change."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from harvestcast.llm import jobs
from harvestcast.llm import manifest as manifests
from harvestcast.llm.manifest import (
    LEAF_FIELDS,
    MerkleTreeConfig,
    build_manifest,
    diff_manifests,
    format_proof_siblings,
    find_unlisted_documents,
    update_manifest,
    verify_documents,
)
from harvestcast.llm.witnesses import IncrementalMerkleTree
from tests.support import assert_same_rows, load, sample_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(row):
    values = (row[name] for name in LEAF_FIELDS)
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_merkle_tree(nodes, arity=3):
    """Return the root and each leaf's proof path as bottom-up (left sibling digests, right sibling digests) pairs."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, position in zip(paths, positions, strict=True):
            start = position - position % arity
            path.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], paths


def build_reference_manifest(rows, arity=3):
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    entries_by_source = [
        sorted(
            (row["doc_id"] is not None, row["doc_id"], compute_leaf_hash(row))
            for row in rows
            if row["source"] == source
        )
        for source in sources
    ]
    trees = [
        build_reference_merkle_tree([leaf for *_, leaf in entries], arity)
        for entries in entries_by_source
    ]
    root, subroot_paths = build_reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        {
            "doc_id": doc_id,
            "source": source,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "path": path + subroot_path,
        }
        for source, entries, (subroot, paths), subroot_path in zip(
            sources, entries_by_source, trees, subroot_paths, strict=True
        )
        for (_, doc_id, leaf), path in zip(entries, paths, strict=True)
    ]


def assert_manifest(manifest_df, rows, arity=3):
    expected = [
        entry | {"path": "".join(map("".join, entry["path"]))}
        for entry in build_reference_manifest(rows, arity)
    ]
    assert_same_rows(
        manifest_df.withColumn("path", format_proof_siblings()).drop(
            "position", "proof"
        ),
        expected,
    )


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_incremental_tree_matches_reference_root_and_proofs(arity):
    for count in range(1, 90):
        leaves, tree = [digest(str(n)) for n in range(count)], IncrementalMerkleTree(
            arity
        )
        proofs = [tree.append(bytes.fromhex(leaf)) for leaf in leaves]
        root = tree.close().hex()
        assert (
            root,
            [[(left.hex(), right.hex()) for left, right in proof] for proof in proofs],
        ) == build_reference_merkle_tree(leaves, arity)


def test_sample_manifest_matches_reference(spark):
    assert_manifest(
        jobs.corpus_manifest(spark, sample_dir("sf0.01")),
        load(sample_dir("sf0.01"), "documents"),
    )


@pytest.mark.parametrize("shape", [MerkleTreeConfig(3, 1), MerkleTreeConfig(2, 3)])
def test_handles_edge_case_rows_across_multiple_block_levels(spark, shape):
    # Synthetic documents: a skewed source, edge-case source names, nulls, and duplicate IDs and rows.
    rows = [(n, "hot", "en", 1, str(n)) for n in range(-5, 77)]
    sources = [None, "", "+", "Z", "é", "￿", "\U0001f600", "nine"]
    rows += [
        (100 * size + n, source, None, None, "ü\n")
        for size, source in enumerate(sources, 2)
        for n in range(size)
    ]
    rows += [
        (None, None, None, None, None),
        (1, "alone", "-", 0, ""),
        (2, "long", "en", 3, "word " * 400_000),
    ]
    rows += [(7, "twice", "en", 1, text) for text in "abbbb"]
    random.Random(0).shuffle(rows)
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in ("leaf", "tree", "key", "root")}
    )
    manifest_df = build_manifest(docs_df, shape=shape)
    assert_manifest(
        manifest_df,
        [dict(zip(LEAF_FIELDS, row, strict=True)) for row in rows],
        shape.arity,
    )
    assert [
        row.verified for row in verify_documents(docs_df, manifest_df).collect()
    ] == [True] * len(rows)


def test_detects_modified_missing_and_added_documents_and_forged_proofs(spark):
    rows = [(n, f"s{n % 2}", "en", 3, "a\nb") for n in range(12)]
    manifest_df = build_manifest(spark.createDataFrame(rows, SCHEMA))
    changed_rows = [
        (0, "s0", "en", 3, "ab"),
        (1, "s0", "en", 3, "a\nb"),
        (2, "s0", None, 3, "a\nb"),
        (99, "s0", "en", 0, ""),
    ]
    docs_df = spark.createDataFrame(changed_rows + rows[4:], SCHEMA)
    forged_df = manifest_df.withColumn(
        "proof", F.expr("if(doc_id = 4, reverse(proof), proof)")
    )
    failed_rows = verify_documents(docs_df, forged_df).filter("NOT verified").collect()
    assert {row.doc_id: row.folded_root is None for row in failed_rows} == {
        0: False,
        1: False,
        2: False,
        3: True,
        4: False,
    }
    assert sorted(
        row.doc_id for row in find_unlisted_documents(docs_df, manifest_df).collect()
    ) == [0, 1, 2, 99]


def test_empty_corpus_has_no_entries_and_single_leaf_is_root(spark):
    single_doc_df = spark.createDataFrame([(1, "s", "en", 1, "x")], SCHEMA)
    assert verify_documents(
        single_doc_df, build_manifest(single_doc_df.limit(0))
    ).isEmpty()
    (entry,) = build_manifest(single_doc_df).collect()
    assert entry.leaf == entry.subroot == entry.root and entry.proof == []


def test_incremental_update_matches_full_rebuild(spark):
    # Synthetic documents. One source is deleted, two new sources add a tree level, and one document changes source.
    rows = [(n, ("quiet", "busy")[n % 2], "en", 1, str(n)) for n in range(24)] + [
        (None, None, None, None, None)
    ]
    upserts = [
        (1, "busy", "en", 1, "edited"),
        (3, "new", "en", 1, "3"),
        rows[5],
        *[(99, "", None, 0, "")] * 2,
    ]
    original_df = build_manifest(spark.createDataFrame(rows, SCHEMA))
    upserts_df = spark.createDataFrame(upserts, SCHEMA).withColumns(
        {name: F.lit(0) for name in ("label", "tree", "key")}
    )
    deletes_df = spark.createDataFrame(
        [(None,), (1,), (7,), (7,), (1000,)], "doc_id long"
    )
    updated_df = update_manifest(
        original_df, upserts_df, deletes_df, shape=MerkleTreeConfig(3, 2)
    )

    corpus = [row for row in rows if row[0] not in (None, 1, 3, 5, 7)] + upserts
    assert_manifest(
        updated_df, [dict(zip(LEAF_FIELDS, row, strict=True)) for row in corpus]
    )
    expected_changes = {
        None: "removed",
        1: "changed",
        3: "changed",
        7: "removed",
        99: "added",
    }
    assert dict(diff_manifests(original_df, updated_df).collect()) == expected_changes
    assert diff_manifests(updated_df, updated_df).isEmpty()


def test_updates_to_and_from_empty_manifest(spark):
    single_doc_df = spark.createDataFrame([(1, "s", "en", 1, "x")], SCHEMA)
    manifest_df = build_manifest(single_doc_df)
    empty_manifest_df = update_manifest(
        manifest_df, single_doc_df.limit(0), single_doc_df
    )
    assert empty_manifest_df.isEmpty()
    assert (
        update_manifest(empty_manifest_df, single_doc_df).collect()
        == manifest_df.collect()
    )


def test_update_recomputes_only_from_first_changed_block(spark, monkeypatch):
    # Synthetic sources with 9 leaves per block. They grow at the end, by a tree level, in the middle or at the start,
    # or shrink to exactly one or two blocks.
    def make_document(source, n):
        return 1000 * list(source_sizes).index(source) + n, source, "en", 1, str(n)

    def spy_append_blocks(nodes_df, shape):
        append_counts.append(dict(nodes_df.groupBy("tree").count().collect()))
        return append_blocks(nodes_df, shape)

    source_sizes = {
        "end": 40,
        "level": 81,
        "middle": 30,
        "start": 12,
        "one": 11,
        "two": 20,
    }
    shape = MerkleTreeConfig(3, 2)
    rows = [
        make_document(source, 2 * n)
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    upserts = [
        make_document("end", 500),
        make_document("level", 500),
        make_document("middle", 41),
        make_document("start", -1),
    ]
    deletes = [
        make_document("one", 18),
        make_document("one", 20),
        make_document("two", 36),
        make_document("two", 38),
    ]
    original_df = build_manifest(spark.createDataFrame(rows, SCHEMA))
    append_blocks = manifests._append_blocks
    append_counts = []
    monkeypatch.setattr(manifests, "_append_blocks", spy_append_blocks)
    updated_df = update_manifest(
        original_df,
        *(spark.createDataFrame(batch, SCHEMA) for batch in (upserts, deletes)),
        shape=shape,
    )

    assert append_counts[0] == {"+end": 5, "+level": 1, "+middle": 13, "+start": 13}
    corpus = [row for row in rows if row not in deletes] + upserts
    assert_manifest(
        updated_df, [dict(zip(LEAF_FIELDS, row, strict=True)) for row in corpus]
    )
    positions_df = updated_df.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "position")))["position"]
    )
    assert all(
        positions == list(range(len(positions)))
        for _, positions in positions_df.collect()
    )


def test_block_root_becomes_tree_root_when_corpus_shrinks_to_one_full_block(spark):
    rows = [(n, "s", "en", 1, str(n)) for n in range(4)]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    updated_df = update_manifest(
        build_manifest(docs_df),
        docs_df.limit(0),
        docs_df.filter("doc_id = 3"),
        shape=MerkleTreeConfig(3, 1),
    )
    assert_manifest(
        updated_df, [dict(zip(LEAF_FIELDS, row, strict=True)) for row in rows[:3]]
    )
