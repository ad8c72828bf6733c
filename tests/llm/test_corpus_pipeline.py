from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from harvestcast.llm.jobs import piece_model
from tests.llm.corpus import SyntheticLanguage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts: list[tuple]):
    return spark.createDataFrame(
        [(i, text, "en", None, text and len(text) or 0) for i, text in texts],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write input tables that trigger every filter stage; return their directory and the expected output texts."""
    data_dir = tmp_path_factory.mktemp("corpus")
    language = SyntheticLanguage(6)
    benchmark_item = language.text(30)
    footer = language.text(15)
    clean = {doc_id: language.text(200) for doc_id in range(120)}
    # "grobnak" is a synthetic toxic term.
    toxic = {
        doc_id: " grobnak ".join(language.text(40) for _ in range(5))
        for doc_id in range(200, 240)
    }
    injected = {
        300: clean[0],
        301: f"{clean[1]} with a new end",
        302: f"{language.text(90)} {benchmark_item}",
        303: None,
    }
    bodies = language.text(80), language.text(80)
    injected |= {304: f"{bodies[0]}\n{footer}", 305: f"{bodies[1]}\n{footer}!"}
    lines = [language.text(20) for _ in range(12)]
    injected |= {
        306: "\n".join(lines),
        307: "\n".join([*lines[:5], f"{lines[5]} reworded", *lines[6:]]),
    }
    injected |= {308: f"{lines[0]}\nWell said."}
    table(spark, list((clean | toxic | injected).items())).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir), clean | {
        303: "",
        304: injected[304],
        305: bodies[1],
        306: injected[306],
        308: "Well said.",
    }


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    data_dir, expected = corpus
    tokenizer = SentencePieceProcessor(model_proto=piece_model(spark))
    assert {
        row.doc_id: tokenizer.decode(row.ids)
        for row in corpus_pipeline.run(spark, data_dir).collect()
    } == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filters_preserve_schema_and_handle_edge_case_rows(spark, corpus, stage):
    long_text = SyntheticLanguage(8).text(60_000)
    docs_df = table(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "no id"),
            (3, "twice\ntwice"),
            (3, "twice\ntwice"),
            (4, long_text),
        ],
    )
    docs_df = docs_df.selectExpr(
        "*",
        *(
            f"'given' AS {name}"
            for name in ("given", "n_exact", "score", "kept", "key")
        ),
    )
    result_df = stage(spark, docs_df, corpus[0])
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    expected_copies = 1 if stage is corpus_pipeline.remove_near_duplicates else 2
    assert Counter(row.doc_id for row in rows) == {
        1: 1,
        2: 1,
        3: expected_copies,
        4: 1,
        None: 1,
    }
    assert long_text in [row.text for row in rows]
    assert all(
        row.n_chars == len(row.text or "") and set(row[5:]) == {"given"} for row in rows
    )


def test_encoding_handles_edge_case_rows(spark, corpus):
    texts = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, SyntheticLanguage(7).text(50_000)),
    ]
    docs_df = table(spark, texts).selectExpr(
        "*", *(f"'given' AS {name}" for name in ("ids", "offsets", "n_tokens"))
    )
    tokenizer = SentencePieceProcessor(model_proto=piece_model(spark))
    rows = corpus_pipeline.encode(spark, docs_df, corpus[0]).collect()
    assert [(row.doc_id, row.ids) for row in rows] == [
        (i, tokenizer.encode(t or "", add_eos=True)) for i, t in texts
    ]
    assert all(row.n_tokens == len(row.ids) == len(row.offsets) - 1 for row in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, corpus, stage, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "empty"))
    assert (
        stage(spark, spark.read.parquet(str(tmp_path / "empty")), corpus[0]).collect()
        == []
    )
