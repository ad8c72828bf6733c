"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import date, timedelta
from itertools import count
from pathlib import Path

from harvestcast.columns import (
    WEATHER_COLUMNS,
    TRACKED_PRODUCT_KEYS,
    base_columns,
    target_column,
)
from tests.support import parse_utc, write_tables

NAN = float("nan")
INF = float("inf")
BOM = "\N{BOM}"
START_DATE = date(2024, 12, 1)
BASIL = "โหระพา"
CABBAGE = "กะหล่ำปลี"
MANGO = "มะม่วง"
RETAIL = "แผงลอย"
GREENS = "ผักใบ"
PER_KILO = "บาทต่อกิโล"
TARGETS = [target_column(key) for key in TRACKED_PRODUCT_KEYS]
INPUTS = base_columns(TRACKED_PRODUCT_KEYS)
NUMERIC_EDGE_CASES = [
    7,
    "7.5",
    " 8 ",
    "1e1",
    "12,5",
    "-",
    "",
    True,
    None,
    NAN,
    "NaN",
    "1d",
    "+3",
    "07",
    "1e999",
    [1],
    {},
    0,
    "3\n",
]
# Synthetic response bodies: valid JSON up to and including the bare NaN, deliberately malformed after it.
RESPONSE_BODIES = [
    '{"price_list": [], "note": "NaN \\" NaN", "exact": 1.10, "big": 12345678901234567890123}',
    BOM + '{\n "a": NaN,\r\n "b": -Infinity}',
    '{"a": 1, "a": 2}',
    "null",
    " 7 ",
    '"text"',
    "[1, 2]",
    "NaN",
    None,
    "",
    "nu",
    "-NaN",
    "1,2",
    "{'a': 1}",
    '{"a": 1} {"a": 2}',
    '{"a": 1}]',
    '{"a": 1,}',
    '{"a": [1',
    "<html>busy</html>",
]


def date_at_offset(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def to_mojibake(text: str) -> str:
    """Simulate encoding corruption by decoding the text's UTF-8 bytes as Windows-1252."""
    return text.encode().decode("cp1252")


def make_price_envelope(
    product, entries, fetched="2025-03-01T00:00:00Z", requested=None, **overrides
) -> str:
    """Build a JSON price envelope from (date, price_min, price_max) tuples; other entries pass through unchanged."""
    price_list = [
        (
            dict(zip(("date", "price_min", "price_max"), e, strict=True))
            if isinstance(e, tuple)
            else e
        )
        for e in entries
    ]
    response = {
        "product_id": product,
        "category_name": RETAIL,
        "group_name": GREENS,
        "unit": PER_KILO,
    }
    envelope = {
        "source": "price",
        "fetched_at_utc": fetched,
        "request": {"params": {"product_id": requested}},
    }
    return json.dumps(
        envelope | {"raw_response": response | {"price_list": price_list} | overrides},
        indent=1,
        default=str,
    )


def make_weather_envelope(
    dates, *measurements, fetched="2025-03-01T00:00:00Z", **overrides
) -> str:
    daily = {"time": dates, **dict(zip(WEATHER_COLUMNS, measurements, strict=False))}
    response = {
        "latitude": 13.5,
        "longitude": "100.25",
        "timezone": " UTC ",
        "daily": daily,
    } | overrides
    return json.dumps(
        {"source": "weather", "fetched_at_utc": fetched, "raw_response": response},
        default=str,
    )


def make_raw_document_rows(
    files: list[tuple[int, str]], start_index: int = 0
) -> list[tuple]:
    """Build raw document rows from (market, text) pairs, with out-of-order landing timestamps."""
    base_landed_at = parse_utc("2025-04-01T00:00:00")
    return [
        (
            f"market={market}/file-{n}.json",
            market,
            base_landed_at + timedelta(hours=n * 7 % 11),
            text,
        )
        for n, (market, text) in enumerate(files, start_index)
    ]


def _make_histories(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    ids, prices, weather = count(), [], []

    def add_price(
        market,
        product,
        key,
        day,
        price_min,
        price_max,
        fetched=parse_utc("2025-03-01T00:00:00"),
    ):
        prices.append(
            (next(ids), market, product, key, day, price_min, price_max, fetched)
        )

    # Markets 2 and 3 have exactly 44 and 43 labelled days.
    for market, days in {1: 110, 2: 45, 3: 44}.items():
        for product_index, key in enumerate(TRACKED_PRODUCT_KEYS):
            for day in range(days):
                base_price = 20 * (product_index + market) + day / 2 + rng.randint(0, 4)
                if market != 1 or not (
                    key == "mango"
                    and 25 <= day < 37
                    or key == "basil"
                    and 50 <= day < 57
                ):
                    add_price(
                        market,
                        f"P{product_index}",
                        key,
                        date_at_offset(day),
                        base_price,
                        base_price + 2,
                    )
    for product, key in [
        ("P9", "basil"),
        ("p0", "basil"),
        ("Z", "Sweet Corn"),
        ("E", ""),
        ("N", None),
        (None, "basil"),
    ]:
        for day in rng.sample(range(110), 6):
            add_price(
                1,
                product,
                key,
                date_at_offset(day),
                rng.choice([None, 0, 9]),
                rng.choice([None, 0, 5, NAN]),
            )
    for day in rng.sample(range(110), 25):
        fetched = rng.choice(
            [
                None,
                parse_utc("2025-03-01T00:00:00"),
                parse_utc("2025-03-01T00:00:00.000001"),
                parse_utc("2024-01-01T00:00:00"),
            ]
        )
        add_price(
            1,
            "P2",
            rng.choice(["garlic"] * 4 + ["leek"]),
            date_at_offset(day),
            rng.choice([0, 70, INF]),
            rng.choice([0, 60]),
            fetched,
        )
    add_price(1, "P0", "basil", date_at_offset(130), None, NAN)
    add_price(1, "U", "unpriced", date_at_offset(3), None, None)
    add_price(5, "P0", "basil", date_at_offset(0), 1, 2)
    add_price(5, "P0", "basil", date_at_offset(70), 3, 4)
    add_price(5, "P0", "basil", date_at_offset(100), 5, 6)
    add_price(5, "Q", "quince", date_at_offset(20), 5, 6)
    add_price(6, "P0", "Not Valid", date_at_offset(1), None, None)
    add_price(7, "P0", "basil", None, 1, 2)
    for market, days in {1: range(-5, 100), 4: range(3), 2: range(40, 45)}.items():
        for day in [*days, *rng.sample(days, len(days) // 3)]:
            if not (market == 1 and 60 <= day < 68):
                values = [
                    rng.choice([None, NAN] + [rng.randint(0, 40)] * 12)
                    for _ in WEATHER_COLUMNS
                ]
                weather.append(
                    (
                        next(ids),
                        market,
                        date_at_offset(day),
                        *values,
                        rng.choice([None] + [parse_utc("2025-03-01T00:00:00")] * 5),
                    )
                )
    weather.append((next(ids), 8, None, 1, 2, 3, None))
    return prices + rng.sample(prices, 30), weather + rng.sample(weather, 10)


def _make_raw_documents() -> list[tuple]:
    dates = [
        str(date_at_offset(111)) + suffix
        for suffix in ("", "T23:00:00-11:00", " noon", "x")
    ]
    dates += [
        "2025-02-30",
        "2025-3-1",
        "01/03/2025",
        "",
        None,
        20250301,
        "0000-01-01",
        " 2025-03-01",
        "2025-03-01\n",
    ]
    timestamps = [
        "2025-03-01T07:00:00+07:00",
        "2025-03-01T00:00:00.5",
        "2025-03-01T00:00:00.25Z",
        "2025-03-09T02:30:00",
    ]
    invalid_timestamps = [
        "2025-03-01 00:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T00:00:00.1234567",
        "2025-03-01",
        5,
        None,
    ]
    names = [
        to_mojibake("Café au lait"),
        "château",
        "Ｌong\u00a0\x1fBean*",
        "ผัก",
        "basil lag 1",
        "Ã\x81",
        12,
        1.5,
        True,
        " ",
    ]
    names += [to_mojibake(to_mojibake("é x")), ["Basil"]]
    files = [
        (
            1,
            make_price_envelope(
                "P0",
                [(date_at_offset(day), 50 + day, 52 + day) for day in range(105, 125)],
                product_name=BASIL,
            ),
        ),
        (
            1,
            BOM
            + make_price_envelope(
                " P1 ",
                [(date_at_offset(2), 1, 2), (date_at_offset(2), 3, 1)],
                product_name=f" {CABBAGE}\t",
            ),
        ),
        (
            1,
            make_price_envelope(
                "P4",
                [(date_at_offset(3), 1, 2)],
                "2020-01-01T00:00:00",
                product_name=to_mojibake(MANGO),
            ),
        ),
        (
            1,
            make_price_envelope(
                "P2",
                [(date_at_offset(day), 5, 6) for day in range(0, 110, 3)],
                product_desc_en="Garlic",
            ),
        ),
        (
            1,
            make_price_envelope(
                "",
                [(day, 1, 2) for day in dates] + [5, None, [1], {}],
                requested="R1",
                unit=None,
            ),
        ),
        (
            1,
            make_price_envelope(
                77,
                [
                    (date_at_offset(90 + n), value, 9)
                    for n, value in enumerate(NUMERIC_EDGE_CASES)
                ],
                category_name="Other",
            ),
        ),
        (1, make_price_envelope(None, [(date_at_offset(1), 1, 2)], group_name=BASIL)),
        (
            1,
            make_price_envelope(
                "P5",
                [],
                product_desc_en="Never priced",
                price_list={"date": "2025-01-01"},
            ),
        ),
        *(
            (1, make_price_envelope("T", [(date_at_offset(100), n, n)], ts))
            for n, ts in enumerate(timestamps)
        ),
        *(
            (
                1,
                make_price_envelope(
                    "B", [(date_at_offset(100), n, None), (date_at_offset(n), 1, 1)], ts
                ),
            )
            for n, ts in enumerate(invalid_timestamps)
        ),
        *(
            (
                2,
                make_price_envelope(
                    f"L{n}", [(date_at_offset(44), n, n)], product_desc_en=name
                ),
            )
            for n, name in enumerate(names)
        ),
        (
            5,
            make_price_envelope(
                "P0",
                [(date_at_offset(100), None, None), (date_at_offset(0), None, None)],
                None,
                product_name=BASIL,
            ),
        ),
        (
            5,
            make_price_envelope(
                "Q", [(date_at_offset(20), 5, 6)], product_desc_en="Pear"
            ),
        ),
        (
            1,
            make_weather_envelope(
                [
                    date_at_offset(day)
                    for day in range(98, 98 + len(NUMERIC_EDGE_CASES))
                ],
                NUMERIC_EDGE_CASES,
                [1, 2],
                list(range(50)),
            ),
        ),
        (
            1,
            make_weather_envelope(
                dates, list(range(len(dates))), None, latitude="north", timezone=7
            ),
        ),
        (
            1,
            make_weather_envelope(
                [date_at_offset(98), date_at_offset(98)],
                [1, None],
                "wet",
                fetched="2025-03-02T00:00:00",
            ),
        ),
        (2, make_weather_envelope([date_at_offset(50)], [30], [0], [80], fetched=None)),
        (9, make_weather_envelope([date_at_offset(0)], [30], [0], [80])),
        (10, make_weather_envelope([], daily=[1])),
        (10, '{"source": "price", "raw_response": null, "request": 3}'),
        (10, '{"source": "Price"}'),
        (10, '{"source": "probe", "source": "\\u0077eather"}'),
        (10, make_price_envelope("P0", [(date_at_offset(0), 1, 2)]) + " trailing"),
        *((11, body) for body in RESPONSE_BODIES if body is not None),
    ]
    rows = make_raw_document_rows(files + files[:2])
    return rows + [
        (f"market=12/upper.{extension}", 12, rows[0][2], files[0][1])
        for extension in ("JSON", "json.tmp")
    ]


def mapping_files() -> list[tuple]:
    header = "thai_name,english_name\n"
    return [
        ("zz_defaults.csv", True, f"{header}{BASIL},Herb\nขิง,Ginger\n"),
        (
            "a_names.csv",
            False,
            f"{BOM}thai_name,english_name\r\n{BASIL},Old\r\n\r\n{CABBAGE},Cabbage\r\nshort\r\n",
        ),
        (
            "b_names.csv",
            False,
            f'note,english_name,thai_name\n"a ""b"",\nc",First,{BASIL}\n,Basil,{BASIL},extra\n,,{CABBAGE}\n',
        ),
        (
            "c_names.csv",
            False,
            f'{header}{to_mojibake(MANGO)},Mango\n"x, y","Two\nLines"',
        ),
        ("d_names.CSV", False, f"{header}{BASIL},Ignored\n"),
        ("e_names.csv", False, f"thai_name, english_name\n{BASIL},Spaced header\n"),
        ("empty.csv", False, ""),
        ("Unit_by_CATEGORY.csv", False, f"{header}{RETAIL},retail\n"),
        ("groups.csv", True, f"{header}{GREENS},greens\n"),
        ("community.csv", False, f"{header}{PER_KILO},per_kilo\n"),
    ]


def _make_fetch_logs() -> tuple[list[tuple], list[tuple]]:
    ids, attempts = count(), []

    def add_attempt(
        run_id,
        run_type,
        source,
        product,
        body,
        status=200,
        start_date=date_at_offset(0),
        end_date=date_at_offset(0),
        timezone="Etc/GMT+7 *~é/&",
    ):
        attempt_id = next(ids)
        fetched_at = parse_utc("2025-03-09T02:59:59.000250") + timedelta(
            hours=attempt_id % 3 * 11
        )
        attempts.append(
            (
                attempt_id,
                run_id,
                run_id % 3,
                run_type,
                source,
                product,
                "-1.5",
                None,
                timezone,
                start_date,
                end_date,
                fetched_at,
                status,
                body,
            )
        )

    for n, body in enumerate(RESPONSE_BODIES):
        add_attempt(1, "daily", "price", f"P{n % 4}", body)
        add_attempt(2, "daily", "weather", None, body)
    for product, status in [
        (None, 200),
        ("a/b %s=$1", 399),
        ("", 200),
        ("P0", 400),
        ("é", None),
    ]:
        add_attempt(3, "daily", "price", product, "{}", status)
    add_attempt(4, "daily", "weather", None, "{}", timezone=None)
    add_attempt(5, "daily", "Price", "P0", "{}")
    for status in (500, 200, 200, 200, 200):
        add_attempt(
            10,
            "backfill",
            "price",
            "B",
            "{}",
            status,
            date(2024, 2, 1),
            date(2024, 2, 29),
        )
        add_attempt(
            11,
            "backfill",
            "weather",
            None,
            "{}",
            status,
            date(2024, 12, 31),
            date(2024, 12, 31),
        )
    add_attempt(
        10, "backfill", "price", "a", "{", 200, date(2024, 1, 15), date(2024, 1, 31)
    )
    add_attempt(
        11, "backfill", "weather", None, None, None, date(2025, 1, 1), date(2025, 1, 1)
    )
    add_attempt(99, "backfill", "price", "orphan", "{}")
    runs = [
        (10, 7, "price", " B,a ,,A,B", "2024-01-15", "2024-03-02"),
        (11, 7, "weather", "ignored", "2024-12-31", "2025-02-01"),
        (12, 7, "price", " , ", "2024-01-01", "2024-01-01"),
        (13, 7, "price", None, "2024-01-01", "2024-01-02"),
        (14, 7, "price", "A", "2024-01-02", "2024-01-01"),
        (15, 7, "weather", None, "2023-02-29", "2024-01-01"),
        (16, 7, "weather", None, "2024-01-01 ", "2024-01-02"),
        (17, 7, "price", "A", "2024-01-01", None),
        (18, 7, "other", None, "2024-05-31", "2024-06-01"),
    ]
    return attempts + attempts[::3], runs


def make_tree(target, split_input, threshold, leaf) -> dict:
    return {
        "target_name": target,
        "split_input": split_input,
        "threshold": threshold,
        "leaf": leaf,
    }


def _make_model_versions(rng: random.Random) -> list[tuple]:
    def make_random_tree(target: str, num_splits: int) -> dict:
        thresholds, leaves = (
            [rng.randint(0, 90) for _ in range(n)] for n in (num_splits, num_splits + 1)
        )
        return make_tree(
            target, [rng.randrange(8) for _ in range(num_splits)], thresholds, leaves
        )

    valid_trees = [
        make_random_tree(target, num_splits)
        for target in TARGETS
        for num_splits in (0, 2, 7, 63)
    ]
    malformed_trees = [
        make_tree(TARGETS[0], [0, 5, -1], [7.5, 1, 1], [1, 2, 3, 4]),
        make_tree(TARGETS[1], [0], [7.5], [1]),
        make_tree(TARGETS[2], [0, 1, 2], [7.5, NAN, 4], [1, 2, 3, 4]),
        make_tree(TARGETS[3], None, None, [1]),
        make_tree("another_target", [0], [8], [NAN, 2]),
        make_tree(None, [], [], [1]),
        None,
    ]
    fill_values = [float(n) for n in range(8)]
    created_at = parse_utc("2025-01-20T00:00:00")
    versions = [
        (
            1,
            1,
            created_at - timedelta(days=60),
            "Approved",
            INPUTS,
            fill_values,
            valid_trees[4:],
        ),
        (1, 3, created_at, "Approved", INPUTS[::-1], fill_values, valid_trees),
        (1, 2, created_at, "Approved", INPUTS, fill_values, valid_trees),
        (
            1,
            4,
            created_at - timedelta(microseconds=1),
            "Approved",
            INPUTS,
            fill_values,
            [],
        ),
        (
            1,
            5,
            created_at + timedelta(days=1),
            "approved",
            INPUTS,
            fill_values,
            valid_trees,
        ),
        (
            2,
            1,
            created_at,
            "Approved",
            ["price_basil", None, "date"],
            [NAN, 1.0, 3.0],
            malformed_trees,
        ),
        (3, 1, created_at, None, INPUTS, fill_values, valid_trees),
        *(
            (
                market,
                0,
                created_at,
                "PendingManualApproval",
                INPUTS,
                fill_values,
                valid_trees[::2],
            )
            for market in (1, 2, 99)
        ),
        (4, 1, created_at, "Approved", [], [], []),
        (5, 1, created_at, "Approved", INPUTS, fill_values, valid_trees),
        (99, 1, created_at, "Approved", INPUTS, fill_values, valid_trees),
    ]
    return [(package_id, *version) for package_id, version in enumerate(versions)]


def _make_scoring_requests(rng: random.Random) -> list[tuple]:
    record = {
        "date": "2025-01-05T10:00:00",
        **{name: rng.randint(0, 90) for name in INPUTS},
        "note": "NaN",
    }
    payloads = [
        record,
        [record, 3, None, [record], {}],
        {"instances": [record, {"date": "soon"}]},
        {},
        [],
    ]
    payloads += [
        {"instances": instances, **record} for instances in (None, record, [], "x")
    ]
    payloads += [
        [{"price_basil": value, "Price_Mango": 1} for value in NUMERIC_EDGE_CASES]
    ]
    bodies = [*map(json.dumps, payloads), BOM + json.dumps(record), *RESPONSE_BODIES]
    requests = [
        (market, "application/json", body) for market in (1, 2) for body in bodies
    ]
    requests += [(market, "application/json", bodies[0]) for market in (1, 3, 4, 50)]
    requests += [
        (1, content_type, bodies[0])
        for content_type in (None, "text/csv", "application/json; charset=utf-8")
    ]
    return [
        (n, market, date_at_offset(n % 3), content_type, body)
        for n, (market, content_type, body) in enumerate(requests)
    ]


def _make_scorer_runs() -> tuple[list[tuple], list[tuple]]:
    def make_output_line(*values):
        return json.dumps(
            {"predictions": [dict.fromkeys(TARGETS[:4], value) for value in values]}
        )

    runs = {
        (1, 60): (
            4,
            {
                "b-2.out": make_output_line(3) + "\r\n \t\r\n" + make_output_line("4"),
                "b-10.out": make_output_line(1, NAN),
                "x.log": "{",
            },
        ),
        (1, 200): (
            3,
            {
                "a.out": BOM
                + '{"predictions": [null, 3]}\n{"other": 1}\n{"predictions": {}}\n'
                + make_output_line("x"),
                "e.out": "",
            },
        ),
        (1, 61): (2, {"a.out": make_output_line(1)}),
        (1, 62): (
            1,
            {
                "a.out": make_output_line(1)
                + "\n[1]\n"
                + make_output_line(2)[:-3]
                + "\n{} {}\nnull"
            },
        ),
        (2, 60): (1, {"a.OUT": make_output_line(1)}),
        (2, 61): (0, {"a.out": make_output_line(1)}),
        (2, 62): (0, {"_DONE": ""}),
        (2, 63): (1, {}),
        (77, 60): (1, {"a.out": make_output_line(5)}),
    }
    manifests = [
        (m, date_at_offset(r), (9 - n) // 2, date_at_offset(n))
        for (m, r), (row_count, _) in runs.items()
        for n in range(row_count)
    ]
    files = [
        (f"{m}/{r}/{name}", m, date_at_offset(r), text)
        for (m, r), (_, run_files) in runs.items()
        for name, text in run_files.items()
    ]
    return manifests, files


def _make_forecasts(rng: random.Random) -> list[tuple]:
    runs = [(1, run_offset) for run_offset in [*range(45, 66), 110, 300]] + [
        (2, 30),
        (2, 60),
        (3, 20),
        (4, 2),
        (5, 70),
        (42, 10),
    ]
    return [
        (
            market,
            date_at_offset(run_offset),
            date_at_offset(run_offset - lag_days),
            *(
                rng.choice([None, NAN, INF, 0] + [rng.randint(40, 150)] * 20)
                for _ in TARGETS
            ),
            group,
        )
        for market, run_offset in runs
        for lag_days, group in zip(
            range(1, 2 if run_offset == 110 else 4), ("g", None, "g"), strict=False
        )
    ]


def _make_metric_points(rng: random.Random) -> list[tuple]:
    start = parse_utc("2025-02-25T00:00:00")
    points = []
    for point_id in range(150):
        timestamp = start + timedelta(
            days=rng.choice([0, 1, 2, 3, 4, 6, 12, 13, 40]),
            seconds=rng.choice([0, 299.999999, 300, 86_399]),
        )
        value = rng.choice([None, NAN, INF, 12, 12, 11.5, 12.5, 3, 20, 30])
        points.append(
            (
                point_id,
                rng.randint(1, 3),
                rng.choice(["OverallMAPE"] * 6 + ["overallmape"]),
                timestamp,
                value,
            )
        )
    return points + points[::4]


def _make_decisions(rng: random.Random, metric_points: list[tuple]) -> list[tuple]:
    """Generate approval decisions around pending versions' creation times and alarm period ends and deadlines."""
    period_starts = [
        ts.replace(minute=ts.minute // 5 * 5, second=0, microsecond=0)
        for _, _, _, ts, _ in metric_points
    ]
    decisions = [
        (1, "version", False, parse_utc("2025-01-19T23:59:59")),
        (1, "version", True, parse_utc("2025-01-20T00:00:00")),
    ]
    decisions += [
        (1, "version", False, parse_utc("2025-01-20T00:00:00")),
        (2, "version", None, parse_utc("2025-01-21T00:00:00")),
    ]
    decisions += [
        (2, "version", False, parse_utc("2025-09-01T09:00:00")),
        (1, "version", True, parse_utc("2025-09-03T09:00:00")),
    ]
    for _ in range(40):
        decided_at = rng.choice(period_starts) + timedelta(
            seconds=300 + rng.choice([-1, 0, 0, 7_000, 86_399, 86_400])
        )
        subject = rng.choice(["retraining"] * 5 + ["Retraining", " version", None])
        decisions.append(
            (
                rng.randint(1, 3),
                subject,
                rng.choice([True, True, False, None]),
                decided_at,
            )
        )
    rows = [(decision_id, *decision) for decision_id, decision in enumerate(decisions)]
    return rows + rows[::3]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    prices, weather = _make_histories(rng)
    attempts, backfills = _make_fetch_logs()
    manifests, outputs = _make_scorer_runs()
    return {
        "price_history": prices,
        "weather_history": weather,
        "raw_documents": _make_raw_documents(),
        "mapping_files": mapping_files(),
        "fetch_log": attempts,
        "backfill_runs": backfills,
        "model_versions": _make_model_versions(rng),
        "scoring_requests": _make_scoring_requests(rng),
        "scoring_manifests": manifests,
        "prediction_files": outputs,
        "forecasts": _make_forecasts(rng),
        "metric_points": (metric_points := _make_metric_points(rng)),
        "approval_decisions": _make_decisions(rng, metric_points),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    return write_tables(output_dir, **make_edge_case_tables(seed))
