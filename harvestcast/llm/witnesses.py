"""An append-only Merkle tree that builds each leaf's inclusion proof incrementally.

Only subtrees in incomplete sibling groups stay in memory, fewer than `arity` per level. Each holds
the partial proofs of its leaves, which are extended by one step when the group is completed.
"""

import hashlib
from typing import NamedTuple

# Each step holds the concatenated digests of a node's left siblings and those of its right siblings.
MerkleProof = list[tuple[bytes, bytes]]


class _Subtree(NamedTuple):
    digest: bytes
    witnesses: list[MerkleProof]


class IncrementalMerkleTree:
    """Merkle tree in which each parent is the SHA-256 of its children's concatenated hex digests."""

    def __init__(self, arity: int) -> None:
        self._arity = arity
        self._open_runs: list[list[_Subtree]] = []

    def append(self, digest: bytes) -> MerkleProof:
        """Append a leaf and return its proof, which is extended in place and is complete after `close`."""
        proof: MerkleProof = []
        self._add(0, _Subtree(digest, [proof]))
        return proof

    def close(self, min_height: int = 0) -> bytes:
        """Complete the partial sibling groups on the right edge and return the root digest.

        If this tree is the last block of a larger one, `min_height` must match the height of the full blocks.
        """
        level = 0
        while (
            level < max(min_height, len(self._open_runs) - 1)
            or len(self._open_runs[level]) > 1
        ):
            if self._open_runs[level]:
                self._complete(level)
            level += 1
        return self._open_runs[level][0].digest

    def _add(self, level: int, subtree: _Subtree) -> None:
        if level == len(self._open_runs):
            self._open_runs.append([])
        self._open_runs[level].append(subtree)
        if len(self._open_runs[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self._open_runs[level] = self._open_runs[level], []
        digests = [subtree.digest for subtree in siblings]
        proofs = []
        for index, subtree in enumerate(siblings):
            step = b"".join(digests[:index]), b"".join(digests[index + 1 :])
            for proof in subtree.witnesses:
                proof.append(step)
            proofs += subtree.witnesses
        self._add(
            level + 1,
            _Subtree(hashlib.sha256(b"".join(digests).hex().encode()).digest(), proofs),
        )
