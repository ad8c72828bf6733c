"""Shingle sets, SuperMinHash signatures (Ertl 2017) and exact intersection sizes for a batch of texts."""

import numpy as np
import xxhash

GOLDEN_GAMMA = 0x9E3779B97F4A7C15
EMPTY_SLOT = np.iinfo(np.uint64).max
POSITION_BITS = 24
INTERSECTION_BLOCK_COLUMNS = 4096


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct word shingle hashes. A text with fewer than `shingle_size` words is one shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_shingles]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def draw_shuffle_step(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a pseudorandom swap position in [rank, num_slots) and a value in [rank, rank + 1) per element.

    Values are fixed-point numbers with the rank in their upper bits.
    """
    bits = mix64(elements + (rank + 1) * GOLDEN_GAMMA % 2**64)
    position = rank + (
        (bits & (1 << POSITION_BITS) - 1) * (num_slots - rank) >> POSITION_BITS
    ).astype(np.intp)
    return position, rank << 64 - POSITION_BITS | bits >> POSITION_BITS


def compute_signatures(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute one signature of `num_slots` minimum values per set.

    Each element permutes the slots with a Fisher-Yates shuffle and draws a value in [j, j + 1) for the j-th.
    This keeps one element from dominating many slots by chance, which lowers the variance. All sets advance
    rank by rank, and a set stops early once its slots are filled, since later ranks only yield larger values.
    """
    signatures = np.full((len(sets), num_slots), EMPTY_SLOT)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])

    def update_signatures(slot: np.ndarray, value: np.ndarray) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slot, value)
        return (signatures == EMPTY_SLOT).any(axis=1)[set_ids]

    position, value = draw_shuffle_step(elements, 0, num_slots)
    is_active = update_signatures(position, value)
    elements, set_ids = elements[is_active], set_ids[is_active]
    rows = np.arange(len(elements))
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
        (len(elements), 1),
    )
    permutations[rows, position[is_active]] = 0
    for rank in range(1, num_slots):
        if not len(elements):
            break
        position, value = draw_shuffle_step(elements, rank, num_slots)
        is_active = update_signatures(permutations[rows, position], value)
        permutations[rows, position] = permutations[rows, rank]
        elements, set_ids, rows = (
            elements[is_active],
            set_ids[is_active],
            rows[is_active],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, together with its band index, to a signed 64-bit key."""
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for row in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + row)
    return keys.view(np.int64)


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes for a block of sets. Diagonal entries are not meaningful."""
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_ids = set_ids[is_shared[element_ids]]
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, INTERSECTION_BLOCK_COLUMNS):
        in_block = (columns >= start) & (columns < start + INTERSECTION_BLOCK_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(INTERSECTION_BLOCK_COLUMNS, num_columns - start)),
            np.float32,
        )
        incidence[set_ids[in_block], columns[in_block] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
