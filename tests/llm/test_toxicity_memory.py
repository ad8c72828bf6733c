"""Tests for driver memory usage when fitting a toxicity model."""

import tracemalloc

from harvestcast.llm.toxicity_model import fit_model


def test_shared_stems_are_not_duplicated_in_memory():
    # Synthetic texts that share the same 200 words.
    shared_text = " ".join(f"{n:04}wordy" for n in range(200))
    toxic_texts, clean_texts = (
        [f"{shared_text} {word} {n}" for n in range(60)]
        for word in ("grumblewort", "meadow")
    )
    tracemalloc.start()
    try:
        fit_model(toxic_texts, clean_texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * 2**20
