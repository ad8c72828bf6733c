"""Find documents that contain a benchmark item, verbatim or paraphrased.

A passage is a candidate if its cosine similarity to an item, in a latent semantic space, is high enough that it
could contain the item. Candidates are verified by word-level longest common subsequence (LCS), and weaker matches
must also contain the item's answer.

The vocabulary is limited to the benchmark's words, since no other word can indicate a leak. The corpus is
tokenised and the space is fitted once for up to `MAX_WORDS` distinct words. Each benchmark shard then takes one
pass over the materialised tokens, which are never shuffled.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from harvestcast.llm.frames import (
    row_key,
    slice_bounds,
    materialise,
    make_batched_text_udf,
    text_or_empty,
    exclude_documents,
    workspace,
)
from harvestcast.llm.latent_space import LatentSpace, fit_latent_space
from harvestcast.llm.passages import (
    PASSAGE_STEP,
    PASSAGE_WORDS,
    SLICE_WORDS,
    count_passage_terms,
    split_words,
)
from harvestcast.llm.terms import Vocabulary, lookup_positions, hash_words
from harvestcast.llm.word_index import WordIndex
from harvestcast.operators.row_streams import RowIterator, map_partition_rows
from harvestcast.sources.datasets import empty_dataset
from harvestcast.sources.files import Scratch

MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, cosine double, overlap double, answer_found boolean"
QUERY_SCHEMA = "shard long, item_id long, words array<long>, answer array<long>, share double, exact boolean, distinctive boolean"
MAX_WORDS = 2**21
IDS_PER_WARNING = 1000
SCORING_BATCH_SIZE = 4096
QUERY_PASSAGES_PER_BATCH = 512
QUERY_SUFFIX_WORDS = 4
MAX_ANSWER_GAP = 8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds and search settings that determine whether a passage leaks a benchmark item.

    Overlap is the fraction of the item's words that occur in order within a window 1.5 times its length.
    A leak needs an overlap of at least `verbatim`, or `paraphrase` with the answer nearby. Items longer than
    a passage are searched passage by passage. The benchmark is processed in shards of about `shard_bytes`.

    An item shorter than `min_words` must match exactly, with its answer following within eight words. If it has
    at least `min_bytes` of letters and digits, no answer is required (e.g. a question in a script without spaces).
    Items that could still match by chance, such as a bare "yes", are skipped and their ids logged in a warning.

    Line deduplication can leave a single line of an item behind, so each line of at least `min_words` is also
    searched for, and must reach `line_overlap`.

    Terms are weighted by IDF raised to `idf_power`, so that rare words, which paraphrases replace first, don't
    dominate the cosine similarity. Each item has its own threshold: `slack` times the cosine of its worst-case
    leak, which retains only its most common words. `exhaustive` skips fitting the latent space and selects
    candidates with a shared-word bound that has no false negatives; cosines are then null. If the benchmark has
    more than `max_terms` distinct words, several words share a term, which bounds the matrix sizes during fitting.
    """

    rank: int = 256
    passes: int = 1
    verbatim: float = 0.7
    paraphrase: float = 0.5
    line_overlap: float = 0.9
    min_words: int = 8
    shard_bytes: int = 500_000
    min_bytes: int = 32
    idf_power: float = 0.5
    slack: float = 0.8
    exhaustive: bool = False
    max_terms: int = 20_000


def benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, text_hash, item_id, cosine, overlap, answer_found.

    `benchmark_df` has item_id, text and optionally `answer`; a missing answer falls back to the item's last
    four words. Other columns are ignored. Null and empty texts match nothing, null ids are reported
    as null, and duplicate rows count once. Texts of any length are searched in full. If either input is
    empty, the result is empty.
    """
    with workspace(docs_df.sparkSession) as scratch:
        match_dfs = list(
            _find_matches_by_shard(
                scratch, docs_df, *_build_query_table(scratch, benchmark_df, rule), rule
            )
        )
    return (
        reduce(
            DataFrame.union,
            match_dfs,
            empty_dataset(docs_df.sparkSession, MATCH_SCHEMA),
        )
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            *(F.max(name).alias(name) for name in ("cosine", "overlap", "answer_found"))
        )
    )


def build_contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per document: doc_id, a `contaminated` flag, matched `item_ids`, and max `overlap` and `cosine`."""
    leaks_df = (
        benchmark_matches(docs_df, benchmark_df, rule)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in ("overlap", "cosine")),
        )
    )
    return (
        docs_df.select(row_key().alias("key"))
        .join(leaks_df, "key", "left")
        .select(
            "key.doc_id",
            F.col("overlap").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
            "cosine",
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return the documents that match no benchmark item, with their columns unchanged."""
    return exclude_documents(docs_df, benchmark_matches(docs_df, benchmark_df, rule))


def windowed_lcs_length(
    item: Sequence[int], words: Sequence[int], window_size: int, min_length: float = 0
) -> int:
    """Return the maximum LCS length between `item` and any `window_size` consecutive `words`, or 0 if below `min_length`.

    The algorithm is bit-parallel: one integer encodes a whole column of the DP table (Crochemore et al. 2001).
    """
    match_masks: dict[int, int] = {}
    for item_pos, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << item_pos
    hits = [
        (pos, match_masks[word])
        for pos, word in enumerate(words)
        if word in match_masks
    ]
    full_mask = (1 << len(item)) - 1

    def lcs_length(first_hit: int, end: int) -> int:
        column = full_mask
        for pos, mask in hits[first_hit:]:
            if pos >= end:
                break
            column = (column + (column & mask) | column & ~mask) & full_mask
        return len(item) - column.bit_count()

    if not hits or (upper_bound := lcs_length(0, len(words))) < min_length:
        return 0
    best = 0
    for first_hit, (pos, _) in enumerate(hits):
        best = max(best, lcs_length(first_hit, pos + window_size))
        if best == upper_bound:
            break
    return best if best >= min_length else 0


class _Query(NamedTuple):
    """A benchmark item or one of its lines, as term ids. `share` is the fraction of the item's words it covers.

    An `exact` query must match verbatim, followed by its `answer` unless it is `distinctive`.
    """

    item_id: int | None
    words: list[int]
    answer: list[int]
    share: float
    exact: bool
    distinctive: bool


def _generate_queries(items: RowIterator, rule: ContaminationRule) -> RowIterator:
    """Yield each item's queries as word hashes. An unsearchable item yields one row without words."""
    for item in items:
        texts = pa.array([item["text"], item.pop("answer"), *item["text"].split("\n")])
        words, answer, *lines = hash_words(texts).to_pylist()
        if len(words) < max(rule.min_words, 1):
            is_distinctive = (
                len("".join(split_words(texts)[0].as_py()).encode()) >= rule.min_bytes
            )
            query = {
                "words": words,
                "answer": answer,
                "share": 1.0,
                "exact": True,
                "distinctive": is_distinctive,
            }
            yield item | query if words and (is_distinctive or answer) else item
            continue
        query = {
            "answer": answer or words[-QUERY_SUFFIX_WORDS:],
            "exact": False,
            "distinctive": True,
        }
        for query_words in [
            words,
            *(
                line
                for line in lines
                if max(rule.min_words, 1) <= len(line) < len(words)
            ),
        ]:
            yield item | query | {
                "words": query_words,
                "share": len(query_words) / len(words),
            }


def _build_query_table(
    scratch: Scratch, benchmark_df: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, range]:
    """Return the query table and its range of shard ids. Log a warning with the ids of any skipped items."""
    answer = text_or_empty("answer") if "answer" in benchmark_df.columns else F.lit("")
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer.alias("answer"),
    )
    num_shards = (
        items_df.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    ) // rule.shard_bytes + 1
    shard_id = F.pmod(F.xxhash64(*items_df.columns), F.lit(num_shards))
    sharded_df = (
        items_df.where(F.col("text") != "")
        .distinct()
        .withColumn("shard", shard_id)
        .repartition("shard")
    )
    queries_df = scratch.table(
        map_partition_rows(
            sharded_df, partial(_generate_queries, rule=rule), QUERY_SCHEMA
        )
    )
    skipped_df = (
        queries_df.where("words IS NULL")
        .select("item_id")
        .sortWithinPartitions("item_id")
    )
    for rows in batched(skipped_df.toLocalIterator(), IDS_PER_WARNING):
        log.warning(
            "Benchmark items too short to tell from chance were not searched: %s",
            [row[0] for row in rows],
        )
    return queries_df.dropna(subset="words"), range(num_shards)


class _QueryPassage(NamedTuple):
    """A passage of a query. A match needs a minimum of `least` of its words, in order, within a window of `span` words."""

    query: _Query
    words: list[int]
    least: int
    span: int


def _build_query_passage(
    query: _Query, start: int, rule: ContaminationRule
) -> _QueryPassage:
    words = query.words[start : start + PASSAGE_WORDS]
    if query.exact:
        return _QueryPassage(query, words, len(words), len(words))
    min_overlap = rule.line_overlap if query.share < 1 else rule.paraphrase
    return _QueryPassage(
        query, words, max(math.ceil(min_overlap * len(words)), 1), len(words) * 3 // 2
    )


class _ShardSearcher:
    """Search texts for one benchmark shard's query passages, using the latent space or falling back to a word index."""

    def __init__(
        self,
        queries: list[_Query],
        query_terms: pa.ListArray,
        space: LatentSpace | None,
        rule: ContaminationRule,
    ) -> None:
        self._space, self._rule = space, rule
        locations = (
            location
            for chunk in count_passage_terms(query_terms)
            for location in zip(chunk.owners, chunk.starts)
        )
        self._pieces = [
            _build_query_passage(queries[i], int(start), rule) for i, start in locations
        ]
        self._last_term = pc.max(query_terms.flatten()).as_py()
        self._latent = np.array(
            [space is not None and not passage.query.exact for passage in self._pieces]
        )
        if space is not None:
            self._directions = _directions(query_terms, space)
            self._bars = np.where(
                self._latent, rule.slack * self._faintest_products(), np.inf
            ).astype(np.float32)

    def _faintest_products(self) -> np.ndarray:
        """Return the dot product of each query passage's unit vector with its worst-case leak.

        A leak can span passages, so the product is scaled to the fraction that must fall within one of them.
        """
        worst_case_leaks = [
            sorted(passage.words, key=self._space.idf.item)[: passage.least]
            for passage in self._pieces
        ]
        lengths = np.array([len(passage.words) for passage in self._pieces])
        min_coverage = np.minimum(
            (lengths + PASSAGE_WORDS - PASSAGE_STEP) / (2 * lengths), 1
        )
        vectors = _embed_passages(
            pa.array(worst_case_leaks, pa.list_(pa.int32())), self._space
        )
        return min_coverage * np.einsum("ij,ij->i", vectors, self._directions)

    def matches(
        self, texts: pa.ListArray
    ) -> Iterator[tuple[int, int | None, float | None, float, bool]]:
        """Yield (text index, item_id, cosine, overlap, answer found) for each verified candidate."""
        for batch in batched(self._confirmed(texts), SCORING_BATCH_SIZE):
            passages, _, query_indices, *_ = map(list, zip(*batch, strict=True))
            for cosine, (_, text_idx, query_idx, overlap, answer_found) in zip(
                self._cosines(passages, query_indices), batch
            ):
                query = self._pieces[query_idx].query
                yield text_idx, query.item_id, cosine, overlap * query.share, answer_found

    def _cosines(
        self, passages: list[np.ndarray], query_indices: list[int]
    ) -> list[float | None]:
        if self._space is None:
            return [None] * len(query_indices)
        unit_vectors = _directions(
            pa.array(passages, pa.list_(pa.int32())), self._space
        )
        return np.einsum(
            "ij,ij->i", unit_vectors, self._directions[query_indices]
        ).tolist()

    def _confirmed(
        self, texts: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, int, int, float, bool]]:
        """Yield (passage, text index, query passage index, overlap, answer found) for each verified candidate."""
        words = texts.values.to_numpy()
        offsets = texts.offsets.to_numpy()
        for text_idx, start, query_idx in self._candidates(texts):
            (query, query_words, min_length, window_size), doc_words = (
                self._pieces[query_idx],
                words[offsets[text_idx] : offsets[text_idx + 1]],
            )
            if query.exact:
                for answer_found in _check_answer_follows(
                    doc_words[start:], query_words, query.answer
                ):
                    if answer_found or query.distinctive:
                        yield doc_words[
                            start : start + PASSAGE_WORDS
                        ], text_idx, query_idx, 1.0, answer_found
                continue
            context_words = doc_words[
                max(start - len(query_words), 0) : start
                + PASSAGE_WORDS
                + len(query_words)
            ].tolist()
            if overlap := windowed_lcs_length(
                query_words, context_words, window_size, min_length
            ) / len(query_words):
                margin = len(query.words) + len(query.answer) + PASSAGE_WORDS
                answer_found = _contains_phrase(
                    doc_words[max(start - margin, 0) : start + PASSAGE_WORDS + margin],
                    query.answer,
                )
                if answer_found or overlap >= self._rule.verbatim:
                    yield doc_words[
                        start : start + PASSAGE_WORDS
                    ], text_idx, query_idx, overlap, answer_found

    def _candidates(self, texts: pa.ListArray) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, query passage index) for each candidate passage to verify."""
        lengths = texts.value_lengths().to_numpy()
        for slice_start, slice_end in slice_bounds(lengths, SLICE_WORDS):
            words = texts[slice_start:slice_end].flatten().to_numpy()
            offsets = np.append(0, np.cumsum(lengths[slice_start:slice_end]))
            index = WordIndex(words, words.max(initial=self._last_term) + 1)
            latent_candidates = (
                self._close(texts[slice_start:slice_end], index, offsets)
                if self._latent.any() and len(words)
                else ()
            )
            for text_idx, start, query_idx in chain(
                latent_candidates, self._anchored(index, offsets)
            ):
                yield slice_start + text_idx, start, query_idx

    def _close(
        self, texts: pa.ListArray, index: WordIndex, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield passages above a query passage's similarity threshold, pruning those with too few matching words nearby.

        Unrelated words increase a passage's norm and lower its cosine, so the threshold applies to the dot product.
        """
        for counts in count_passage_terms(texts):
            vectors = counts.weighted(self._space.idf).times(self._space.basis)
            positions = offsets[counts.owners] + counts.starts
            for block_start in range(0, len(self._pieces), QUERY_PASSAGES_PER_BATCH):
                block = slice(block_start, block_start + QUERY_PASSAGES_PER_BATCH)
                above_threshold = (
                    self._directions[block] @ vectors.T > self._bars[block, None]
                )
                for query_idx, rows in enumerate(
                    map(np.flatnonzero, above_threshold), block_start
                ):
                    _, query_words, min_length, window_size = self._pieces[query_idx]
                    context_windows = positions[rows] - len(
                        query_words
                    ), PASSAGE_WORDS + 2 * len(query_words)
                    for row in rows[
                        index.may_hold(
                            np.array(query_words),
                            min_length,
                            window_size,
                            *context_windows,
                        )
                    ]:
                        yield int(counts.owners[row]), int(
                            counts.starts[row]
                        ), query_idx

    def _anchored(
        self, index: WordIndex, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """For each non-latent query passage, yield the passages within its length of one of its anchors."""
        lengths = np.diff(offsets)
        for query_idx in np.flatnonzero(~self._latent).tolist():
            _, query_words, min_length, window_size = self._pieces[query_idx]
            anchors = index.anchors(np.array(query_words), min_length, window_size)
            text_indices = np.searchsorted(offsets, anchors, side="right") - 1
            positions = anchors - offsets[text_indices]
            lower_bounds = np.maximum(
                (positions - len(query_words) - PASSAGE_WORDS) // PASSAGE_STEP + 1, 0
            )
            last_passage_indices = np.maximum(
                -(-(lengths[text_indices] - PASSAGE_WORDS) // PASSAGE_STEP), 0
            )
            upper_bounds = np.minimum(
                (positions + len(query_words)) // PASSAGE_STEP, last_passage_indices
            )
            passage_ranges = set(
                zip(text_indices.tolist(), lower_bounds.tolist(), upper_bounds.tolist())
            )
            yield from {
                (text_idx, i * PASSAGE_STEP, query_idx)
                for text_idx, low, high in passage_ranges
                for i in range(low, high + 1)
            }


def _embed_passages(texts: pa.ListArray, space: LatentSpace) -> np.ndarray:
    """Project each passage into the latent space."""
    return np.concatenate(
        [
            counts.weighted(space.idf).times(space.basis)
            for counts in count_passage_terms(texts)
        ]
    )


def _directions(texts: pa.ListArray, space: LatentSpace) -> np.ndarray:
    vectors = _embed_passages(texts, space)
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-20)
    )


def _contains_phrase(words: np.ndarray, phrase: list[int]) -> bool:
    return len(words) >= len(phrase) and bool(
        (np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase)
        .all(axis=1)
        .any()
    )


def _check_answer_follows(
    words: np.ndarray, phrase: list[int], answer: list[int]
) -> Iterator[bool]:
    """Yield whether `answer` follows each occurrence of `phrase` that starts in the first passage of `words`."""
    for start in np.flatnonzero(words[:PASSAGE_WORDS] == phrase[0]):
        end = start + len(phrase)
        if words[start:end].tolist() == phrase:
            yield bool(answer) and _contains_phrase(
                words[end : end + MAX_ANSWER_GAP + len(answer)], answer
            )


def _find_matches_by_shard(
    scratch: Scratch,
    docs_df: DataFrame,
    queries_df: DataFrame,
    shard_ids: range,
    rule: ContaminationRule,
) -> Iterator[DataFrame]:
    """Tokenise the corpus, fit the latent space, and materialise each shard's matches.

    If the shards have more than `MAX_WORDS` distinct words in total, the shard range is first halved recursively.
    """
    shard_queries_df = queries_df.where(
        F.col("shard").between(shard_ids[0], shard_ids[-1])
    )
    words_df = shard_queries_df.select(
        F.explode(F.concat("words", "answer"))
    ).distinct()
    if len(shard_ids) > 1 and words_df.count() > MAX_WORDS:
        for half in shard_ids[: len(shard_ids) // 2], shard_ids[len(shard_ids) // 2 :]:
            yield from _find_matches_by_shard(scratch, docs_df, queries_df, half, rule)
        return
    vocabulary = Vocabulary(
        words_df.toArrow()[0].combine_chunks().sort(), rule.max_terms
    )
    if not len(vocabulary.hashes):
        return
    tokenise_udf = make_batched_text_udf(
        "words binary", lambda: lambda texts: [vocabulary.packed(hash_words(texts))]
    )
    tokenised_df = docs_df.select(
        row_key().alias("key"), tokenise_udf(text_or_empty())["words"].alias("words")
    )
    corpus_df = scratch.table(tokenised_df.select("key.*", "words"))
    space = (
        None
        if rule.exhaustive
        else _fit_search_space(scratch, corpus_df, shard_queries_df, vocabulary, rule)
    )
    for shard_id in shard_ids:
        if (
            query_rows := queries_df.where(F.col("shard") == shard_id)
            .select(*_Query._fields)
            .collect()
        ):
            yield materialise(
                _search_shard(corpus_df, query_rows, vocabulary, space, rule),
                "benchmark-matches",
            )


def _fit_search_space(
    scratch: Scratch,
    corpus_df: DataFrame,
    queries_df: DataFrame,
    vocabulary: Vocabulary,
    rule: ContaminationRule,
) -> LatentSpace:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"words": vocabulary.packed(batch["words"])})
            for batch in batches
        )

    packed_df = scratch.table(
        queries_df.select("words").mapInArrow(pack_batches, "words binary")
    )
    return fit_latent_space(
        corpus_df,
        packed_df,
        vocabulary.count,
        rule.rank,
        rule.passes,
        rule.idf_power,
        vocabulary.unpacked,
    )


def _search_shard(
    corpus_df: DataFrame,
    query_rows: list[Row],
    vocabulary: Vocabulary,
    space: LatentSpace | None,
    rule: ContaminationRule,
) -> DataFrame:
    """Return the matches for one shard. Its words are reindexed so that other shards' words don't distort the cosines."""
    word_to_id = {
        word: i
        for i, word in enumerate(
            sorted({word for row in query_rows for word in row.words + row.answer}), 1
        )
    }
    queries = [
        _Query(
            item_id,
            [word_to_id[word] for word in words],
            [word_to_id[word] for word in answer],
            *rest,
        )
        for item_id, words, answer, *rest in query_rows
    ]
    shard_hashes = pa.array(list(word_to_id), pa.int64())
    shard_space = space and space.take(
        vocabulary.of_code[lookup_positions(vocabulary.hashes, shard_hashes)]
    )
    searcher = _ShardSearcher(
        queries,
        pa.array([query.words for query in queries], pa.list_(pa.int32())),
        shard_space,
        rule,
    )
    schema = to_arrow_schema(StructType.fromDDL(MATCH_SCHEMA))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.drop_columns("words")
            for texts in vocabulary.unpacked(batch["words"], shard_hashes):
                if matches := list(searcher.matches(texts)):
                    row_indices, *match_columns = map(list, zip(*matches, strict=True))
                    yield pa.record_batch(
                        [
                            keys["doc_id"].take(row_indices),
                            keys["text_hash"].take(row_indices),
                            *match_columns,
                        ],
                        schema,
                    )
                keys = keys.slice(len(texts))

    return corpus_df.mapInArrow(search_batches, MATCH_SCHEMA)
