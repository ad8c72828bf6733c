import random
import string
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.llm.edit_distance import bounded_edit_distance
from harvestcast.llm.line_dedup import LineMatchConfig, dedup_lines
from harvestcast.llm.line_templates import split_skewed_buckets
from harvestcast.sources.files import Scratch
from tests.llm.corpus import documents

ALPHABET = "abcde fgé😀"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(
    rng: random.Random, line: str, n_edits: int, alphabet: str = ALPHABET
) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(rows: list[tuple], config: LineMatchConfig) -> list[tuple]:
    seen_lines, results = [], []
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            thresholds = [
                min(
                    config.max_edits,
                    min(len(line), len(seen)) // config.min_segment - 1,
                )
                for seen in seen_lines
            ]
            if line in seen_lines:
                n_exact += 1
            elif any(
                abs(len(line) - len(seen)) <= t and edit_distance(line, seen) <= t
                for seen, t in zip(seen_lines, thresholds)
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen_lines += [line] if line.strip(" ") else []
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(retained_lines) + n_exact + n_near,
                n_exact,
                n_near,
            )
        )
    return results


@pytest.mark.parametrize("limit", [0, 3, 14])
def test_bounded_edit_distance_matches_reference_dp(spark, limit):
    rng = random.Random(limit)
    pairs = [("", ""), ("", "ab"), ("abc", ""), ("aaaa", "aaa")]
    for alphabet in ("ab", ALPHABET) * 300:
        line = "".join(rng.choices(alphabet, k=rng.randint(0, 70)))
        pairs.append(
            (
                line,
                apply_random_edits(rng, line, rng.randint(0, 2 * limit + 2), alphabet),
            )
        )
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    for left, right, actual in pairs_df.select(
        "*", bounded_edit_distance(F.col("a"), F.col("b"), limit)
    ).collect():
        assert actual == min(edit_distance(left, right), limit + 1), (left, right)


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(),
        LineMatchConfig(2, 3, crowded=2),
        LineMatchConfig(4, 5, crowded=4),
        LineMatchConfig(crowded=1),
    ],
)
def test_line_dedup_matches_brute_force(spark, matching):
    rng = random.Random(matching.max_edits)
    base_lines = [
        "".join(rng.choices(ALPHABET, k=size))
        for size in (2, 6, 10, 15, 23, 25, 35, 37, 47, 49, 60, 96, 120)
    ]
    rows = [
        (
            i,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 7))
                for _ in range(5)
            ),
        )
        for i in range(70)
    ]
    expected = brute_force_line_dedup(rows, matching)
    assert sum(row[4] for row in expected) > 30
    assert (
        sorted(
            row[:5] for row in dedup_lines(documents(spark, rows), matching).collect()
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_line = "".join(random.Random(1).choices(ALPHABET, k=60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n \nb\n\na"),
        (4, "c\nb"),
        (4, "c\nb"),
        (4, "d\nc"),
        (None, "d\ne"),
    ]
    rows += [(5, long_line), (6, f"x{long_line[:30_000]}{long_line[30_001:]}y")]
    result_df = dedup_lines(
        documents(spark, rows, "line", "key", "_key", "_facts", "n_near")
    )
    added_columns = ["n_near", "n_lines", "n_exact", "copied_share"]
    assert result_df.columns == [
        "doc_id",
        "text",
        "line",
        "key",
        "_key",
        "_facts",
        *added_columns,
    ]
    assert sorted(
        (
            (r.doc_id or 9, r.text, r.n_lines, r.n_exact, r.n_near, r["_key"])
            for r in result_df.collect()
        )
    ) == [
        (1, None, 0, 0, 0, "given"),
        (2, "", 0, 0, 0, "given"),
        (3, "a\n\n \nb\n", 6, 1, 0, "given"),
        (4, "c", 2, 1, 0, "given"),
        (4, "c", 2, 1, 0, "given"),
        (4, "d", 2, 1, 0, "given"),
        (5, long_line, 1, 0, 0, "given"),
        (6, "", 1, 0, 1, "given"),
        (9, "e", 2, 1, 0, "given"),
    ]


def test_keeps_only_first_line_of_large_near_duplicate_cluster(spark):
    rows = [
        (i, f"This page was put together by the archive in {i:03d} seconds or so")
        for i in range(1000)
    ]
    assert [
        row.doc_id
        for row in dedup_lines(documents(spark, rows)).filter("text != ''").collect()
    ] == [0]


@pytest.mark.parametrize("templates", [[0], [1, 2, 3]])
def test_templated_line_dedup_matches_brute_force(spark, templates):
    rng, config, lines = (
        random.Random(len(templates)),
        LineMatchConfig(min_segment=6, crowded=24),
        [],
    )
    line_formats = [
        "GET /archive/all/pages/{}",
        "GET /archive/{} took 12 ms",
        "GET /archive/all/the/pages/{}",
        "id={}",
    ]
    for _ in range(240):
        new_line = line_formats[rng.choice(templates)].format(
            "".join(rng.choices(ALPHABET, k=rng.randint(9, 13)))
        )
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.randint(1, 4))
            if lines and rng.random() < 0.3
            else new_line
        )
    lines += [
        line[:-12] + apply_random_edits(rng, line[-12:], 3) for line in lines[:60]
    ]
    rows = [(n, "\n".join(lines[n::30])) for n in range(30)]
    expected = brute_force_line_dedup(rows, config)
    assert sum(row[4] for row in expected) > 50
    assert (
        sorted(row[:5] for row in dedup_lines(documents(spark, rows), config).collect())
        == expected
    )


def test_splits_skewed_bucket_of_templated_lines_despite_outliers(spark):
    rng = random.Random(2)
    template = "https://archive.example.org/collections/pages/item/{}?view=full"
    lines = [
        template.format("".join(rng.choices(string.ascii_lowercase, k=12)))
        for _ in range(4000)
    ]
    lines += [apply_random_edits(rng, line, 9) for line in lines[:20]]
    entries_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).selectExpr(
        "line",
        "0L AS bucket",
        f"{len(lines)}L AS crowd",
        "true AS indexed",
        "3 AS edits",
    )
    with Scratch(spark) as scratch:
        rebucketed_df = reduce(
            DataFrame.unionByName, split_skewed_buckets(scratch, entries_df, 3, 256)
        )
        assert (
            rebucketed_df.filter("indexed").agg(F.sum("crowd")).first()[0]
            < len(lines) ** 2 / 100
        )


def test_copied_share_distinguishes_copy_from_quotation(spark):
    lines = [f"{n} {letter * 47}" for n, letter in enumerate("abcdefghij")]
    rows = [
        (1, "\n".join(lines)),
        *[(2, "\n".join([*lines[:9], "z" * 49]))] * 2,
        (3, f"{lines[0]}\nIndeed."),
    ]
    shares = [
        row.copied_share
        for row in dedup_lines(documents(spark, rows)).orderBy("doc_id").collect()
    ]
    assert shares == pytest.approx([0, 0.9, 0.9, 0.1])


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
