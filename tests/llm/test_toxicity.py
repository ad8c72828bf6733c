import math
import re
import zlib

import pytest
import zstandard
from pyspark.sql import functions as F

from harvestcast.llm.jobs import HOLDOUT_CONDITION, toxicity_model, toxicity_scores
from harvestcast.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from harvestcast.llm.toxicity_model import fit_model
from tests.llm.corpus import SyntheticLanguage, documents
from tests.support import load, sample_dir

# Synthetic words that stand in for real insults.
INSULTS = ["grobnak", "vexwort", "snurgle", "plimtoad"]
LANGUAGE = SyntheticLanguage(4)


def rude(count: int) -> str:
    tokens = LANGUAGE.words(count)
    for i in LANGUAGE.rng.sample(range(count), 3):
        tokens[i] = LANGUAGE.rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model():
    return fit_model(
        [rude(120) for _ in range(40)],
        [LANGUAGE.text(120) + " agrobnaks" for _ in range(150)],
    )


def test_classifies_unseen_texts_without_substring_false_positives(model):
    scorer = model.scorer()
    assert (scorer([rude(150).upper() for _ in range(100)])[0] >= 0.7).mean() >= 0.97
    assert (
        scorer([LANGUAGE.text(150) + " agrobnaks" * 3 for _ in range(100)])[0] < 0.7
    ).all()


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_text = LANGUAGE.text(100_000)
    scores, suspect_counts = model.scorer()(
        [clean_text, " ".join([clean_text, rude(50), rude(50), rude(50)])]
    )
    assert scores[0] < 0.7 <= scores[1] and suspect_counts[1] >= 5


def test_scores_match_sliding_window_reference(spark, model):
    compression_params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=14,
        chain_log=14,
        search_log=5,
        min_match=5,
        strategy=zstandard.STRATEGY_GREEDY,
    )

    def get_compressed_size(window: bytes, dict_content: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            b"\1" * 8 + dict_content + b"\1" * 8192, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=compression_params)
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=compression_params
            ).compress(window)
        )

    def compute_reference_score(text: str) -> tuple[float, int]:
        normalized = f" {re.sub('[^a-z0-9]', ' ', text.lower()).title()} ".encode()
        dictionaries = model.dictionaries
        windows = [
            normalized[i : i + 60] + bytes(32) for i in range(0, len(normalized), 48)
        ]
        is_suspect = [
            get_compressed_size(window, dictionaries.ordinary)
            - get_compressed_size(window, dictionaries.toxic)
            > model.margin
            for window in windows
        ]
        max_rolling_count = max(
            sum(is_suspect[i : i + 32]) for i in range(len(is_suspect))
        )
        features = (
            1,
            math.log(max_rolling_count + 1),
            math.log(sum(is_suspect) + 1),
            math.log(len(is_suspect)),
        )
        return pytest.approx(
            1 / (1 + math.exp(-math.sumprod(features, model.weights)))
        ), sum(is_suspect)

    texts = [
        "",
        "Grobnak!",
        *(
            make_text(count)
            for make_text in (rude, LANGUAGE.text)
            for count in (3, 40, 900)
        ),
    ]
    rows = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.score, row.suspect_windows) for row in rows] == list(
        map(compute_reference_score, texts)
    )


def test_logs_when_max_entries_truncates_dictionary(caplog):
    truncated_model = fit_model(
        [rude(60) for _ in range(30)],
        [LANGUAGE.text(60) for _ in range(60)],
        max_entries=2,
    )
    assert len(truncated_model.dictionaries.toxic.split(b"\1")) <= 2
    assert "max_entries keeps only 2 of" in caplog.text


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    toxic_text = rude(60)
    docs_df = documents(
        spark,
        [(1, None), (2, ""), (None, "fine"), (3, toxic_text), (3, toxic_text)],
        "score",
        "_score",
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert 0 <= scores[0] == scores[1] < 0.7 <= scores[3] == scores[4] <= 1
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:3]
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_falls_back_to_base_rate_when_a_class_is_missing(spark):
    docs_df = documents(spark, [(1, "one"), (2, "two"), (3, None), (4, "four")])
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 0), (2, 0), (3, 1), (4, None), (None, 1)], "doc_id long, toxic int"
    )
    for train_labels_df, base_rate in ((labels_df, 0.25), (labels_df.limit(0), 0.5)):
        assert [
            row.score
            for row in score_toxicity(
                docs_df, train_toxicity(docs_df, train_labels_df)
            ).collect()
        ] == [pytest.approx(base_rate)] * 4


def test_holdout_recall_and_precision_on_sample_data(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in load(sample_dir("sf0.1"), "labels")
    }
    rows = toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in ((1, 1), (0, 1), (1, 0))
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.85
        and true_pos / (true_pos + false_pos) >= 0.95
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = F.when(F.expr(HOLDOUT_CONDITION), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity_model(spark, str(tmp_path)) == toxicity_model(spark, data_dir)
