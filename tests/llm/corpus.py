"""Small synthetic corpora for tests."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, setting each extra column to the literal "given"."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs_df.withColumns({name: F.lit("given") for name in extra_columns})


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


class SyntheticLanguage:
    """Text generator that samples a random vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed: int, size: int = 3000) -> None:
        self.rng = random.Random(seed)
        self._words = words(self.rng, size)
        self._weights = [1 / (rank + 3) for rank in range(size)]

    def words(self, count: int) -> list[str]:
        return self.rng.choices(self._words, self._weights, k=count)

    def text(self, word_count: int) -> str:
        return " ".join(self.words(word_count))
