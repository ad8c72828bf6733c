import re
from itertools import accumulate

from pyspark.sql import functions as F

from harvestcast.llm.spans import find_match_spans, replace_spans, prefix_scan


def test_prefix_scan_accumulates_across_chunk_boundaries(spark):
    arrays = [
        [(7 * i) % 11 for i in range(size)] for size in (0, 1, 63, 64, 65, 128, 1000)
    ]
    df = spark.createDataFrame([(values,) for values in arrays], "a array<int>")
    for row in df.select(
        "a",
        prefix_scan(F.col("a")).alias("sums"),
        prefix_scan(F.col("a"), F.greatest).alias("tops"),
    ).collect():
        assert row.sums == list(accumulate(row.a, initial=0))
        assert row.tops == list(accumulate(row.a, max, initial=0))


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "12", "a1b22", "😀 7 é😀 88\n9", "none", "1 " * 500]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, spans in df.select(
        "text", find_match_spans(F.col("text"), "[0-9]+")
    ).collect():
        assert [tuple(span) for span in spans] == [
            (m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", text)
        ]


def test_replacing_overlapping_spans_removes_all_covered_text(spark):
    df = spark.createDataFrame(
        [
            (
                "\ufeff😀abcdefgh\ufeffi",
                [(2, 6, "<1>"), (3, 5, "<2>"), (5, 8, "<3>"), (9, 10, "<4>")],
            ),
            ("same", []),
        ],
        "text string, spans array<struct<start:int,end:int,replacement:string>>",
    )
    replaced = [
        row[0]
        for row in df.select(replace_spans(F.col("text"), F.col("spans"))).collect()
    ]
    assert replaced == ["\ufeff😀<1><3>g<4>\ufeffi", "same"]
