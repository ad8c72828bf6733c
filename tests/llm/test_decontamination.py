import random
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from harvestcast.llm import decontamination
from harvestcast.llm.decontamination import (
    ContaminationRule,
    benchmark_matches,
    windowed_lcs_length,
    build_contamination_report,
    drop_contaminated,
)
from harvestcast.llm.jobs import benchmark_leaks
from harvestcast.llm.latent_space import fit_latent_space
from harvestcast.llm.terms import Vocabulary, hash_words
from harvestcast.llm.word_index import WordIndex
from tests.llm.corpus import SyntheticLanguage, documents
from tests.support import load, sample_dir

ITEM_SCHEMA = "item_id long, text string"


def reference_dp_score(left: list[int], right: list[int]) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[-1]))
    return row[-1]


def test_windowed_lcs_matches_reference_dp():
    rng = random.Random(0)
    for _ in range(200):
        item, text, window_size = (
            rng.choices(range(5), k=rng.randint(1, 12)),
            rng.choices(range(7), k=30),
            rng.randint(1, 20),
        )
        assert windowed_lcs_length(item, text, window_size) == max(
            reference_dp_score(item, text[start : start + window_size])
            for start in range(30)
        )


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng, n_terms = random.Random(1), 61

    def generate_topic_texts(count: int) -> list[list[int]]:
        return [
            rng.choices(
                [0, *range(1 + 12 * (n % 5), 13 + 12 * (n % 5))], k=rng.randint(5, 200)
            )
            for n in range(count)
        ]

    def count_passage_terms(texts: list[list[int]]) -> np.ndarray:
        passages = [
            text[start : start + 64]
            for text in texts
            for start in range(0, max(len(text) - 32, 1), 32)
        ]
        return np.array(
            [np.bincount(passage, minlength=n_terms)[1:] for passage in passages]
        )

    corpus = generate_topic_texts(300)
    queries = generate_topic_texts(10)
    dfs = (
        spark.createDataFrame([(text,) for text in texts], "words array<int>")
        for texts in (corpus, queries)
    )
    space = fit_latent_space(
        *(df.repartition(11) for df in dfs), n_terms, rank=5, passes=2
    )

    corpus_counts = count_passage_terms(corpus)
    idf = np.log((len(corpus_counts) + 2) / ((corpus_counts > 0).sum(axis=0) + 1))
    gram = 0
    for counts in (corpus_counts, count_passage_terms(queries)):
        weights = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
        weights /= np.linalg.norm(weights, axis=1, keepdims=True)
        gram = gram + weights.T @ weights / len(counts)
    exact_basis = np.linalg.eigh(gram)[1][:, -5:]
    assert space.idf[1:] == pytest.approx(idf, rel=1e-5)
    assert (
        np.linalg.svd(exact_basis.T @ space.basis[1:], compute_uv=False).min() > 0.999
    )


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(shard_bytes=40_000),
        ContaminationRule(exhaustive=True),
    ],
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, rule):
    language = SyntheticLanguage(2)
    rng = language.rng
    items = [language.words(rng.randint(15, 60)) for _ in range(199)] + [
        language.words(300)
    ]

    def paraphrase(item: list[str]) -> list[str]:
        return [
            token
            for i, word in enumerate(item)
            for token in ([f"new{i}"], [word, "well"], [word])[min(i % 8, 2)]
        ]

    transforms = [
        list,
        lambda item: [f"“{word.upper()}”," for word in item],
        paraphrase,
        lambda item: item[::-1],
    ]
    rows = [
        (
            n,
            " ".join(
                [
                    *language.words(rng.randint(0, 300)),
                    *transforms[n % 4](items[n]),
                    *language.words(rng.randint(0, 99)),
                ]
            ),
        )
        for n in range(199)
    ]
    rows += [
        (199, " ".join(items[199][100:200])),
        *((n, language.text(400)) for n in range(200, 600)),
    ]
    matches_df = benchmark_matches(
        documents(spark, rows),
        spark.createDataFrame(list(enumerate(map(" ".join, items))), ITEM_SCHEMA),
        rule,
    )
    expected = {(n, n) for n in range(200) if n % 4 < 3 or n == 199}
    assert {(row.doc_id, row.item_id) for row in matches_df.collect()} == expected


def test_every_window_with_enough_shared_words_has_an_anchor():
    rng = random.Random(6)
    for _ in range(300):
        phrase = rng.choices(range(1, 30), k=rng.randint(1, 64))
        text = rng.choices(range(40), k=rng.randint(0, 150))
        min_shared = rng.randint(1, len(phrase))
        window_size = len(phrase) * 3 // 2
        anchors = WordIndex(np.array(text, np.int32), 40).anchors(
            np.array(phrase), min_shared, window_size
        )
        for start in range(len(text)):
            if (
                Counter(phrase) & Counter(text[start : start + window_size])
            ).total() >= min_shared:
                assert ((anchors >= start) & (anchors < start + window_size)).any()


def test_search_matches_brute_force_when_rare_words_are_replaced(spark):
    language = SyntheticLanguage(7)
    rule = ContaminationRule()
    frequency = Counter(language.words(100_000))
    items = [language.words(language.rng.randint(15, 40)) for _ in range(10)]
    texts = [language.words(100) for _ in range(60)]
    for n, item in enumerate(items):
        indices_by_rarity = sorted(range(len(item)), key=lambda i: frequency[item[i]])
        for percent in (20, 30, 40, 50, 60):
            replaced_indices = indices_by_rarity[: len(item) * percent // 100]
            paraphrase = [
                "other" if i in replaced_indices else word
                for i, word in enumerate(item)
            ]
            for suffix in ([], [f"answer{n}"]):
                texts.append(
                    [*language.words(language.rng.randint(0, 90)), *paraphrase, *suffix]
                )

    expected = {}
    for n, item in enumerate(items):
        for doc_id, text in enumerate(texts):
            threshold = rule.paraphrase if f"answer{n}" in text else rule.verbatim
            if reference_dp_score(item, text) / len(item) >= threshold:
                max_lcs = max(
                    reference_dp_score(item, text[start : start + len(item) * 3 // 2])
                    for start in range(len(text))
                )
                if max_lcs / len(item) >= threshold:
                    expected[doc_id, n] = max_lcs / len(item)
    rows = [(n, " ".join(item), f"answer{n}") for n, item in enumerate(items)]
    benchmark_df = spark.createDataFrame(rows, f"{ITEM_SCHEMA}, answer string")
    matches = benchmark_matches(
        documents(spark, enumerate(map(" ".join, texts))), benchmark_df
    ).collect()
    assert len(matches) == len(expected) >= 60
    assert {(row.doc_id, row.item_id): row.overlap for row in matches} == expected


@pytest.mark.parametrize("size", [250, 260, 70_000])
def test_packed_words_beyond_max_terms_share_term_ids_but_remain_distinguishable(size):
    hashes = hash_words(
        pa.array([" ".join(f"Word{n}," for n in range(size))])
    ).flatten()
    vocab = Vocabulary(hashes, max_terms=10)
    texts = ["word1", "", "word2 " * 200_000, f" word9 unknown WORD{size - 1} "]
    packed = vocab.packed(hash_words(pa.array(texts))[1:])
    assert [batch.to_pylist() for batch in vocab.unpacked(packed)] == [
        [[], [3] * 200_000],
        [[10, 0, 10]],
    ]
    assert [batch.to_pylist() for batch in vocab.unpacked(packed[2:], hashes)] == [
        [[10, 0, size]]
    ]


def test_benchmark_exceeding_max_words_is_searched_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_WORDS", 10)
    language = SyntheticLanguage(11)
    items = [(n, language.text(30)) for n in range(8)]
    docs_df = documents(spark, [(99, "filler " * 200_000), *items]).coalesce(1)
    rule = ContaminationRule(shard_bytes=sum(len(text.encode()) for _, text in items))
    matches = benchmark_matches(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA), rule
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in matches) == [
        (n, n) for n in range(8)
    ]


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(shard_bytes=40_000, max_terms=1_000)],
)
def test_single_fit_recalls_paraphrases_when_benchmark_size_exceeds_rank(
    spark, monkeypatch, rule
):
    monkeypatch.setattr(
        decontamination, "fit_latent_space", fit_spy := Mock(wraps=fit_latent_space)
    )
    language = SyntheticLanguage(9, 6000)
    frequency = Counter(language.words(200_000))
    texts = []
    items = [language.words(language.rng.randint(15, 60)) for _ in range(600)]
    for n, item in enumerate(items):
        replaced_indices = sorted(range(len(item)), key=lambda i: frequency[item[i]])[
            : len(item) * (20 + n % 3 * 5) // 100
        ]
        paraphrase = (
            "other" if i in replaced_indices else word for i, word in enumerate(item)
        )
        texts.append(
            " ".join(
                [
                    language.text(language.rng.randint(0, 90)),
                    *paraphrase,
                    language.text(40),
                ]
            )
        )
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    matches = (
        benchmark_matches(documents(spark, enumerate(texts)), benchmark_df, rule)
        .filter("doc_id = item_id")
        .collect()
    )
    match_counts = Counter(row.doc_id % 3 for row in matches)
    assert min(match_counts[noise_level] for noise_level in range(3)) >= 198
    assert all(0 < row.cosine <= 1 for row in matches)
    fit_spy.assert_called_once()


def test_zeroed_singular_vectors_yield_no_matches(spark, monkeypatch):
    def fit_with_zero_basis(*args):
        space = fit_latent_space(*args)
        return replace(space, basis=np.zeros_like(space.basis))

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_with_zero_basis)
    rows = [(1, SyntheticLanguage(10).text(30))]
    assert (
        benchmark_matches(
            documents(spark, rows), spark.createDataFrame(rows, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    language = SyntheticLanguage(3)
    question = [f"term{n}" for n in range(20)]
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question)
    )
    rows = [
        (0, f"{paraphrase} Forty two!"),
        (1, f"{paraphrase} who knows"),
        (2, "forty two"),
        (3, language.text(5000)),
    ]
    benchmark_df = spark.createDataFrame(
        [(7, " ".join(question), "forty-two")], f"{ITEM_SCHEMA}, answer string"
    )
    (match,) = benchmark_matches(documents(spark, rows), benchmark_df).collect()
    assert (match.doc_id, match.item_id, match.overlap, match.answer_found) == (
        0,
        7,
        0.6,
        True,
    )


def test_single_line_of_item_matches_only_verbatim(spark):
    language = SyntheticLanguage(5)
    lines = [language.text(30), language.text(12), language.text(3)]
    edited_line = " ".join(
        word if i % 4 else "other" for i, word in enumerate(lines[1].split())
    )
    rows = [
        (n, f"{language.text(200)} {line}")
        for n, line in enumerate([lines[1], edited_line, lines[2]])
    ]
    benchmark_df = spark.createDataFrame([(7, "\n".join(lines))], ITEM_SCHEMA)
    (match,) = benchmark_matches(documents(spark, rows), benchmark_df).collect()
    assert (match.doc_id, match.item_id, match.overlap) == (0, 7, 12 / 45)


def test_short_items_are_matched_verbatim_or_logged_as_skipped(spark, caplog):
    # The questions and answers are synthetic.
    chinese_text = "如果一个篮子里有十二个芒果，卖掉五个以后还剩多少个？"
    items = [
        (1, "Who founded Zorvath?", "Quilbex"),
        (2, chinese_text, None),
        (3, "yes", None),
        (4, "?!", "no"),
    ]
    texts = [
        f"{SyntheticLanguage(8).text(126)} Q: Who founded Zorvath? A: Quilbex.",
        f"练习：{chinese_text}",
        "Who founded Zorvath? Nobody knows, yes?! No.",
        "Who really founded Zorvath? Quilbex.",
    ]
    benchmark_df = spark.createDataFrame(items, f"{ITEM_SCHEMA}, answer string")
    matches = benchmark_matches(
        documents(spark, enumerate(texts)), benchmark_df
    ).collect()
    assert {(r.doc_id, r.item_id, r.overlap, r.answer_found) for r in matches} == {
        (0, 1, 1.0, True),
        (1, 2, 1.0, False),
    }
    assert "not searched: [3, 4]" in caplog.text


def test_job_flags_contaminated_sample_documents(spark):
    data_dir = sample_dir("sf0.01")
    items = [item["text"] for item in load(data_dir, "benchmark")]
    expected = {
        doc["doc_id"]: any(item in doc["text"] for item in items)
        for doc in load(data_dir, "documents")
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_leaks(spark, data_dir).collect()
    } == expected


def test_handles_edge_case_rows(spark):
    language = SyntheticLanguage(4)
    item = language.text(30)
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (None, item),
        (4, item),
        (4, item),
        (4, "!"),
        (5, f"{language.text(300_000)} {item}"),
    ]
    docs_df = documents(spark, rows, "terms", "key", "_key", "item_id")
    benchmark_df = spark.createDataFrame(
        [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "yes")],
        ITEM_SCHEMA,
    )
    assert sorted(drop_contaminated(docs_df, benchmark_df).collect()) == [
        docs_df.collect()[i] for i in (0, 1, 2, 6)
    ]
    assert not any(
        row.contaminated
        for row in build_contamination_report(docs_df, benchmark_df.limit(0)).collect()
    )
    assert build_contamination_report(docs_df.limit(0), benchmark_df).collect() == []
