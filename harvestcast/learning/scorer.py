"""Score the records in a task by traversing a stored model's trees.

Stored trees may differ in depth and may be malformed. Null, missing and non-finite entries are read as
NaN, and a traversal that depends on such an entry makes the prediction for its target null.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_TRAVERSALS_PER_BATCH = 100_000

TreeTraversal = Callable[[np.ndarray], np.ndarray]


class _RaggedArray:
    """Variable-length numeric lists, one per tree, with vectorised indexing."""

    def __init__(self, lists: pa.ListArray) -> None:
        self.sizes = lists.value_lengths().fill_null(0).to_numpy()[:, None]
        self._starts = np.cumsum(self.sizes)[:, None] - self.sizes
        self._values = np.append(_to_finite_array(lists.flatten()), np.nan)

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self._values[
            np.where(
                (indices >= 0) & (indices < self.sizes), self._starts + indices, -1
            )
        ]

    def whole(self, size: int) -> np.ndarray | None:
        """Return the flattened values if every list has length `size` and no missing values, otherwise None."""
        values = self._values[:-1]
        return (
            values
            if (self.sizes == size).all() and not np.isnan(values).any()
            else None
        )


def _to_finite_array(values: pa.Array) -> np.ndarray:
    numbers = values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(numbers), numbers, np.nan)


def _build_feature_matrix(
    records: pa.ListArray, names: list, fill_values: list
) -> np.ndarray:
    """Build an imputed matrix from (name, value) entries in model order, plus a NaN column for unknown features."""
    feature_names = pa.array(names, pa.string())
    entries = records.flatten()
    features = np.full((len(records), len(names) + 1), np.nan)
    column_indices = (
        pc.index_in(entries.field("name"), feature_names).fill_null(-1).to_numpy()
    )
    features[records.value_parent_indices().to_numpy(), column_indices] = (
        _to_finite_array(entries.field("value"))
    )
    ordered = features[:, pc.index_in(feature_names, feature_names).to_numpy()]
    fills = _to_finite_array(
        pa.array([*fill_values, *[None] * len(names)][: len(names)], pa.float64())
    )
    return np.column_stack(
        [np.where(np.isnan(ordered), fills, ordered), np.full(len(records), np.nan)]
    )


def _traverse_with_checks(
    splits: _RaggedArray,
    thresholds: _RaggedArray,
    leaves: _RaggedArray,
    lost: np.ndarray,
    inputs: np.ndarray,
) -> np.ndarray:
    """Return the leaf value for each tree and input row. Trees flagged as invalid in `lost` yield NaN."""
    rows = np.arange(len(inputs))
    node = np.zeros((len(lost), len(inputs)), np.intp)
    while (active := (node < splits.sizes) & ~lost).any():
        column = splits.at(node)
        threshold = thresholds.at(node)
        value = inputs[
            rows,
            np.where((column >= 0) & (column < inputs.shape[1]), column, -1).astype(
                np.intp
            ),
        ]
        lost = lost | (active & (np.isnan(value) | np.isnan(threshold)))
        node = np.where(active, 2 * node + 1 + (value >= threshold), node)
    return np.where(lost, np.nan, leaves.at(node - splits.sizes))


def _build_fast_traversal(
    splits: _RaggedArray,
    thresholds: _RaggedArray,
    leaves: _RaggedArray,
    inputs: np.ndarray,
) -> TreeTraversal | None:
    """Return an unchecked traversal if all trees are valid and equally deep and no input is missing, otherwise None."""
    size = int(splits.sizes[0, 0])
    width = inputs.shape[1]
    columns, split_thresholds, leaf_values = (
        splits.whole(size),
        thresholds.whole(size),
        leaves.whole(size + 1),
    )
    if (
        size == 0
        or size & (size + 1)
        or any(array is None for array in (columns, split_thresholds, leaf_values))
    ):
        return None
    if (
        columns.min() < 0
        or columns.max() >= width - 1
        or np.isnan(inputs[:, :-1]).any()
    ):
        return None
    columns, tree = columns.astype(np.intp), np.arange(len(splits.sizes))[:, None]

    def traverse(rows: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, rows.size, width)
        node = np.zeros_like(tree)
        for _ in range(size.bit_length()):
            flat_index = node + tree * size
            node = (
                2 * node
                + 1
                + (
                    rows.take(columns.take(flat_index) + row_offsets)
                    >= split_thresholds.take(flat_index)
                )
            )
        return leaf_values.take(node + (tree * (size + 1) - size))

    return traverse


def _sum_tree_predictions(
    model: pa.StructScalar, records: pa.ListArray
) -> dict[str, np.ndarray]:
    """Sum the tree outputs per record for each target that has at least one tree."""
    trees = model["trees"].values
    trees = trees and trees.filter(pc.struct_field(trees, "target_name").is_valid())
    if not trees:
        return {}
    inputs = _build_feature_matrix(
        records,
        model["feature_columns"].as_py() or [],
        model["fill_values"].as_py() or [],
    )
    tree_arrays = [
        _RaggedArray(trees.field(name)) for name in ("split_input", "threshold", "leaf")
    ]
    targets = trees.field("target_name").dictionary_encode()
    is_invalid = (
        trees.field("split_input").is_null().to_numpy(zero_copy_only=False)[:, None]
    )
    traverse = _build_fast_traversal(*tree_arrays, inputs) or partial(
        _traverse_with_checks, *tree_arrays, is_invalid
    )

    totals = np.zeros((len(targets.dictionary), len(records)))
    batch_size = MAX_TRAVERSALS_PER_BATCH // len(trees) + 1
    for start in range(0, len(records), batch_size):
        leaf_values = traverse(inputs[start : start + batch_size])
        batch_totals = totals[:, start : start + batch_size]
        indices = np.arange(batch_totals.size).reshape(batch_totals.shape)[
            targets.indices.to_numpy()
        ]
        batch_totals[:] = np.bincount(
            indices.ravel(), leaf_values.ravel(), batch_totals.size
        ).reshape(batch_totals.shape)
    return dict(zip(targets.dictionary.to_pylist(), totals, strict=True))


def predict_records(
    model_parts: Iterable[pa.StructScalar], records: pa.ListArray
) -> pa.MapArray:
    """Return a target-to-prediction map for each record, merged across all stored parts of a model."""
    part_totals = sorted(
        (_sum_tree_predictions(part, records) for part in model_parts), key=list
    )
    totals = {target: values for part in part_totals for target, values in part.items()}
    offsets = np.arange(len(records) + 1, dtype=np.int32) * len(totals)
    names = pa.array(list(totals), pa.string()).take(
        np.tile(np.arange(len(totals)), len(records))
    )
    return pa.MapArray.from_arrays(
        offsets,
        names,
        pa.array(np.array([*totals.values()]).T.ravel(), from_pandas=True),
    )
