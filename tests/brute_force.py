"""Brute-force Python reference implementations for jobs whose expected output cannot be expressed in SQL."""

import csv
import io
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from statistics import fmean
from urllib.parse import urlencode

from harvestcast.definitions import build_sql_definition
from tests.support import load, run_sql

PRODUCT_KEYS = ["basil", "cabbage", "garlic", "long_bean", "mango"]
WEATHER_MEASURES = [
    "temperature_2m_mean",
    "precipitation_sum",
    "relative_humidity_2m_mean",
]
BASE_COLUMNS = WEATHER_MEASURES + [f"price_{key}" for key in PRODUCT_KEYS]
TARGETS = [f"target_next_day_price_{key}" for key in PRODUCT_KEYS]
LABEL_FIELDS = {
    "product": "product_name",
    "category": "category_name",
    "group": "group_name",
    "unit": "unit",
}
CALENDAR_COLUMNS = [
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "week_of_year",
    "day_of_year",
    "quarter",
    "is_weekend",
]
INVALID = object()
ONE_DAY = timedelta(days=1)


def parse(text):
    try:
        return json.loads(text.removeprefix("\N{BOM}"))
    except (ValueError, AttributeError):
        return INVALID


def get_nested(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def items(value):
    return value if isinstance(value, list) else []


def string(value):
    return str(value) if type(value) in (str, int) else None


def parse_number(value):
    if isinstance(value, str) and value.strip(" ") == value.strip():
        value = parse(value)
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def parse_date(value):
    try:
        return date.fromisoformat(
            re.match(r"(\d{4}-\d\d-\d\d)([T ]|\Z)", value, re.ASCII)[1]
        )
    except (TypeError, ValueError):
        return None


def parse_timestamp(value):
    try:
        pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
        parsed = datetime.fromisoformat(re.fullmatch(pattern, value, re.ASCII)[0])
        return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
    except (TypeError, ValueError):
        return None


def repair_mojibake(text):
    if any(
        marker in text for marker in ("\xc2", "\xc3", "\xe2", "\xe0\xb8", "\xe0\xb9")
    ):
        try:
            return str(bytes(text, "windows-1252"), "utf-8")
        except UnicodeError:
            pass
    return text


def cleaned(value):
    text = unicodedata.normalize("NFKC", repair_mojibake(string(value) or ""))
    return re.sub(r"\s+", " ", text).strip(" ") or None


def to_product_key(name):
    ascii_name = "".join(char for char in cleaned(name) or "" if char.isascii())
    return "_".join(re.findall("[a-z0-9]+", ascii_name.lower())) or "unnamed"


def pick(row, *columns):
    return {column: row[column] for column in columns}


def omit(row, *columns):
    return {column: value for column, value in row.items() if column not in columns}


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def mean(values):
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


def fetch_time_sort_key(row):
    return row["fetched_at_utc"] or datetime.max


def predict_record(model, record):
    """Score a record with the model's tree ensemble and return one prediction per target."""

    def get_at_index(values, index):
        if index < 0:
            raise IndexError(index)
        return values[index]

    def predict_tree(tree):
        node, num_splits = 0, len(tree["split_input"])
        while node < num_splits:
            feature_index = tree["split_input"][node]
            value = record.get(get_at_index(model["feature_columns"], feature_index))
            value = (
                parse_number(get_at_index(model["fill_values"], feature_index))
                if value is None
                else value
            )
            node = 2 * node + (
                1 if value < parse_number(tree["threshold"][node]) else 2
            )
        return parse_number(tree["leaf"][node - num_splits])

    predictions = {}
    for target, trees in group_rows(
        filter(None, model["trees"]), "target_name"
    ).items():
        try:
            predictions[target] = sum(map(predict_tree, trees))
        except (TypeError, IndexError):
            predictions[target] = None
    return omit(predictions, None)


def build_daily_series(prices, weather, get_series_names):
    """Return {(market, series): {day: raw value}} for every day in each market's date range."""
    values, ordinals = {}, defaultdict(list)
    for row in sorted(prices, key=lambda row: row["product_id"]):
        if row["product_key"] is not None and row["price_mid"] is not None:
            values[row["market_id"], "price_" + row["product_key"], row["date"]] = row[
                "price_mid"
            ]
    for row in weather:
        values |= {
            (row["market_id"], measure, row["date"]): row[measure]
            for measure in WEATHER_MEASURES
        }
    for market, _, day in values:
        ordinals[market].append(day.toordinal())
    calendars = {
        market: list(map(date.fromordinal, range(min(d), max(d) + 1)))
        for market, d in ordinals.items()
    }
    return {
        (market, series): {day: values.get((market, series, day)) for day in calendar}
        for market, calendar in calendars.items()
        for series in get_series_names(market)
    }


def build_long_features(daily_series):
    for (market, series), raw in daily_series.items():
        filled = {
            d: next(
                (
                    raw[d - n * ONE_DAY]
                    for n in range(8)
                    if raw.get(d - n * ONE_DAY) is not None
                ),
                None,
            )
            for d in raw
        }
        for day in raw:
            yield {
                "market_id": market,
                "series": series,
                "date": day,
                "filled_value": filled[day],
                "was_missing": int(raw[day] is None),
                **{f"lag_{n}": filled.get(day - n * ONE_DAY) for n in (1, 7, 14, 28)},
                **{
                    f"rolling_mean_{n}": mean(
                        filled.get(day - k * ONE_DAY) for k in range(n)
                    )
                    for n in (3, 7, 14)
                },
                "target_next_day": (
                    None if series in WEATHER_MEASURES else raw.get(day + ONE_DAY)
                ),
            }


def build_history_series(prices, weather):
    by_market = group_rows(
        [row for row in prices if row["product_key"] is not None], "market_id"
    )
    return build_daily_series(
        prices,
        weather,
        lambda market: {
            *BASE_COLUMNS,
            *("price_" + row["product_key"] for row in by_market[market]),
        },
    )


class ExpectedResults:
    """Expected output rows for each job, exposed as a property named after the job."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        return load(self.data_dir, name)

    def sql(self, name):
        return run_sql(build_sql_definition(name), self.data_dir).to_pylist()

    @cached_property
    def attempts(self):
        attempts = {row["attempt_id"]: row for row in self.table("fetch_log")}.values()
        for row in attempts:
            kind = row["source_kind"]
            ts = row["fetched_at"]
            product = row["product_id"]
            response = parse(row["response_text"])
            status_code = row["http_status_code"]
            is_valid_response = (
                status_code is not None
                and status_code < 400
                and response is not INVALID
            )
            is_saved = is_valid_response and (kind != "price" or product is not None)
            start = str(row["from_date"])
            end = str(row["to_date"])
            params = {
                "latitude": row["latitude"] or "",
                "longitude": row["longitude"] or "",
                "start_date": start,
            }
            params |= {
                "end_date": end,
                "daily": ",".join(WEATHER_MEASURES),
                "timezone": row["zone_name"] or "",
            }
            row["request_url"] = "https://weather.example.invalid/daily?" + urlencode(
                params
            )
            request = {"request_url": row["request_url"], "query_params": params}
            prefix = "weather"
            if kind == "price":
                params = {"product_id": product, "from_date": start, "to_date": end}
                request = {
                    "request": {
                        "url": "https://prices.example.invalid/quotes",
                        "params": params,
                    }
                }
                prefix = f"product_id={product}/price-{product}"
            envelope = {
                "project": "produce-watch",
                "environment": "dev",
                "source": kind,
                **request,
            }
            envelope |= {
                "fetched_at_utc": ts.isoformat(timespec="microseconds"),
                "http_status_code": status_code,
            }
            path = f"source={kind}/{ts:year=%Y/month=%m/day=%d}/{prefix}-{ts:%Y%m%dT%H%M%SZ}-{row['attempt_id']}.json"
            row["status"] = "saved" if is_saved else "failed"
            row["object_key"] = path if is_saved else None
            row["envelope"] = (
                json.dumps(envelope | {"raw_response": response}, sort_keys=True)
                if is_saved
                else None
            )
        return list(attempts)

    def _ingest(self, kind, extra_col):
        daily = group_rows(self.attempts, "run_kind", "source_kind")["daily", kind]
        return [
            pick(
                r,
                "attempt_id",
                "run_id",
                "market_id",
                extra_col,
                "status",
                "object_key",
                "envelope",
            )
            for r in daily
        ]

    @property
    def ingest_prices(self):
        return self._ingest("price", "product_id")

    @property
    def ingest_weather(self):
        return self._ingest("weather", "request_url")

    @property
    def ingest_run_summary(self):
        daily = [
            r
            for r in self.attempts
            if r["run_kind"] == "daily" and r["source_kind"] in ("price", "weather")
        ]
        for (_, _, kind), rows in group_rows(
            daily, "run_id", "market_id", "source_kind"
        ).items():
            failed_products = [
                row["product_id"] for row in rows if row["status"] == "failed"
            ]
            yield pick(rows[0], "run_id", "market_id", "source_kind") | {
                "successful_count": len(rows) - len(failed_products),
                "failed_count": len(failed_products),
                "status_code": (
                    {"price": 207, "weather": 500}[kind] if failed_products else 200
                ),
                "failed_products": sorted(set(failed_products) - {None}),
            }

    def _with_states(self, requests, kind, join_keys, *extra_cols):
        attempts_by_key = group_rows(
            group_rows(self.attempts, "source_kind")[kind], *join_keys
        )
        for request in requests:
            attempts = attempts_by_key[tuple(request[key] for key in join_keys)]
            successes = [row for row in attempts if row["status"] == "saved"]
            latest = max(
                successes,
                key=lambda r: (r["fetched_at"], r["attempt_id"]),
                default=dict.fromkeys(extra_cols),
            )
            state = "saved" if successes else "failed" if attempts else "pending"
            yield request | {"attempts": len(attempts), "state": state} | pick(
                latest, *extra_cols
            )

    @property
    def backfill_prices(self):
        windows = group_rows(self.sql("monthly_windows"), "run_id")
        requests = []
        for run in group_rows(self.table("backfill_runs"), "source_kind")["price"]:
            products = dict.fromkeys(
                filter(
                    None,
                    (
                        raw_id.strip(" ")
                        for raw_id in (run["product_ids"] or "").split(",")
                    ),
                )
            )
            pairs = [
                (w, p)
                for w in sorted(windows[run["run_id"]], key=lambda w: w["window_no"])
                for p in products
            ]
            for index, (window, product) in enumerate(pairs, 1):
                requests.append(
                    omit(window, "window_no", "source_kind")
                    | {"request_no": index, "product_id": product}
                )
        return self._with_states(
            requests,
            "price",
            ["run_id", "product_id", "from_date", "to_date"],
            "object_key",
        )

    @property
    def backfill_weather(self):
        requests = [
            omit(w, "source_kind")
            for w in group_rows(self.sql("monthly_windows"), "source_kind")["weather"]
        ]
        return self._with_states(
            requests,
            "weather",
            ["run_id", "from_date", "to_date"],
            "request_url",
            "object_key",
        )

    @cached_property
    def documents(self):
        rows = self.table("raw_documents")
        for row in rows:
            body = row["body"] = parse(row["file_text"])
            row["status"] = (
                get_nested(body, "source")
                if get_nested(body, "source") in ("price", "weather")
                else "other"
            )
            if not isinstance(body, dict):
                row["status"] = "malformed"
            if not row["source_key"].endswith(".json"):
                row["status"] = "ignored"
            row["response"] = get_nested(body, "raw_response")
            entries_path = {"price": ["price_list"], "weather": ["daily", "time"]}.get(
                row["status"]
            )
            row["entries"] = entries_path and items(
                get_nested(row["response"], *entries_path)
            )
            row["entry_count"] = entries_path and len(row["entries"])
            row["fetched_at_utc"] = entries_path and parse_timestamp(
                body.get("fetched_at_utc")
            )
        return group_rows(rows, "status")

    @property
    def raw_zone_scan(self):
        columns = ("source_key", "market_id", "status", "fetched_at_utc", "entry_count")
        return [pick(row, *columns) for rows in self.documents.values() for row in rows]

    @property
    def clean_label_text(self):
        fields = ["product_id", "product_desc_en", *LABEL_FIELDS.values()]
        counts = Counter(
            (f, string(get_nested(row["response"], f)))
            for row in self.documents["price"]
            for f in fields
        )
        return [
            {
                "field": f,
                "raw_text": t,
                "clean_text": cleaned(t),
                "was_repaired": repair_mojibake(t) != t,
                "document_count": n,
            }
            for (f, t), n in counts.items()
            if t is not None
        ]

    @cached_property
    def names(self):
        translations = {}
        for file in sorted(
            self.table("mapping_files"),
            key=lambda f: (not f["is_builtin"], f["file_name"]),
        ):
            file_name = file["file_name"]
            kind = next(
                (
                    kind
                    for kind in ("category", "group", "unit")
                    if kind in file_name.lower()
                ),
                "product",
            )
            header, *records = [
                *csv.reader(
                    io.StringIO(file["file_text"].removeprefix("\N{BOM}"), newline="")
                ),
                [],
            ]
            for record in records if file_name.endswith(".csv") else []:
                fields = dict(zip(header, map(cleaned, record), strict=False))
                if fields.get("thai_name") and fields.get("english_name"):
                    entry = {
                        "kind": kind,
                        **pick(fields, "thai_name", "english_name"),
                        "file_name": file_name,
                    }
                    translations[kind, fields["thai_name"]] = entry
        return translations

    @property
    def name_dictionary(self):
        return self.names.values()

    @cached_property
    def resolve_products(self):
        rows = []
        for document in self.documents["price"]:
            row = pick(document, "source_key", "market_id")
            response = document["response"]
            requested_id = get_nested(
                document["body"], "request", "params", "product_id"
            )
            row["product_id"] = cleaned(get_nested(response, "product_id")) or cleaned(
                requested_id
            )
            for kind, label in LABEL_FIELDS.items():
                row[f"{label}_th"] = cleaned(get_nested(response, label))
                row[f"{label}_en"] = get_nested(
                    self.names.get((kind, row[f"{label}_th"])), "english_name"
                )
            name = (
                cleaned(get_nested(response, "product_desc_en"))
                or row["product_name_en"]
                or row["product_id"]
            )
            name = name or "unknown_product"
            rows.append(
                row
                | {"product_name_en": name, "product_name_en_key": to_product_key(name)}
            )
        return rows

    @property
    def untranslated_names(self):
        for kind, label in LABEL_FIELDS.items():
            for name, rows in group_rows(self.resolve_products, f"{label}_th").items():
                if name and (kind, name) not in self.names:
                    yield {
                        "kind": kind,
                        "thai_name": name,
                        "document_count": len(rows),
                        "market_count": len(group_rows(rows, "market_id")),
                        "first_source_key": min(row["source_key"] for row in rows),
                    }

    @property
    def price_observations(self):
        for document, product in zip(
            self.documents["price"], self.resolve_products, strict=True
        ):
            for position, entry in enumerate(document["entries"]):
                low = parse_number(get_nested(entry, "price_min"))
                high = parse_number(get_nested(entry, "price_max"))
                if product["product_id"] and parse_date(get_nested(entry, "date")):
                    yield pick(
                        document, "source_key", "market_id", "fetched_at_utc"
                    ) | {
                        "position": position,
                        "product_id": product["product_id"],
                        "date": parse_date(entry["date"]),
                        "price_min": low,
                        "price_max": high,
                        "price_mid": mean([low, high]),
                        "price_spread": None if None in (low, high) else high - low,
                    }

    @property
    def weather_observations(self):
        for document in self.documents["weather"]:
            response = document["response"]
            values = {
                m: dict(enumerate(items(get_nested(response, "daily", m))))
                for m in WEATHER_MEASURES
            }
            for position, raw_date in enumerate(document["entries"]):
                if parse_date(raw_date):
                    yield pick(
                        document, "source_key", "market_id", "fetched_at_utc"
                    ) | {
                        "position": position,
                        "date": parse_date(raw_date),
                        **{
                            measure: parse_number(values[measure].get(position))
                            for measure in WEATHER_MEASURES
                        },
                        **{
                            name: parse_number(response.get(name))
                            for name in ("latitude", "longitude")
                        },
                        "timezone": cleaned(response.get("timezone")),
                    }

    @staticmethod
    def _winners(observations, *dedup_keys):
        for rows in group_rows(observations, *dedup_keys).values():
            latest = max(
                rows,
                key=lambda r: (fetch_time_sort_key(r), r["source_key"], r["position"]),
            )
            provenance = {
                "source_record_count": len(rows),
                "latest_source_key": latest["source_key"],
            }
            partition = {"year": latest["date"].year, "month": latest["date"].month}
            yield omit(latest, "source_key", "position") | provenance | partition

    @cached_property
    def stream_clean_prices(self):
        labels = {
            row["source_key"]: omit(row, "source_key") for row in self.resolve_products
        }
        latest_rows = self._winners(
            self.price_observations, "market_id", "date", "product_id"
        )
        return [row | labels[row["latest_source_key"]] for row in latest_rows]

    @cached_property
    def stream_clean_weather(self):
        return list(self._winners(self.weather_observations, "market_id", "date"))

    @staticmethod
    def _exported(row):
        fetched_at = row["fetched_at_utc"]
        return row | {
            "date": str(row["date"]),
            "fetched_at_utc": fetched_at and f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
        }

    @property
    def clean_prices(self):
        return map(self._exported, self.stream_clean_prices)

    @property
    def clean_weather(self):
        return map(self._exported, self.stream_clean_weather)

    @property
    def keyed_prices(self):
        return [
            row | {"product_key": row["product_name_en_key"]}
            for row in self.stream_clean_prices
        ]

    @property
    def expected_series(self):
        mapped = {
            to_product_key(entry["english_name"])
            for entry in self.names.values()
            if entry["kind"] == "product"
        }
        for market, rows in group_rows(self.keyed_prices, "market_id").items():
            observed = dict(group_rows(rows, "product_key"))
            for position, key in enumerate(sorted({*mapped, *observed}), 1):
                yield {
                    "market_id": market,
                    "series": f"price_{key}",
                    "position": position,
                    "is_observed": key in observed,
                    "is_mapped": key in mapped,
                    "product_count": len(
                        group_rows(observed.get(key, []), "product_id")
                    ),
                }

    @cached_property
    def built_series(self):
        weather_by_market = group_rows(self.stream_clean_weather, "market_id")
        expected = group_rows(self.expected_series, "market_id")
        return {
            market: [row["series"] for row in rows]
            for market, rows in expected.items()
            if market in weather_by_market
        }

    @cached_property
    def build_datasets(self):
        def get_series_names(market):
            return (
                WEATHER_MEASURES + self.built_series[market]
                if market in self.built_series
                else []
            )

        return list(
            build_long_features(
                build_daily_series(
                    self.keyed_prices, self.stream_clean_weather, get_series_names
                )
            )
        )

    @property
    def feature_schema(self):
        for market, price_series in self.built_series.items():
            base_series = WEATHER_MEASURES + price_series
            columns_by_role = {
                "key": [("date", None)],
                "weather": [(name, name) for name in WEATHER_MEASURES],
                "price": [(name, name) for name in price_series],
                "missing_indicator": sorted(
                    (f"{base}_was_missing", base) for base in base_series
                ),
                "lag": sorted(
                    (f"{base}_lag_{n}", base)
                    for base in base_series
                    for n in (1, 7, 14, 28)
                ),
                "rolling": sorted(
                    (f"{base}_rolling_mean_{n}", base)
                    for base in base_series
                    for n in (3, 7, 14)
                ),
                "calendar": [(name, None) for name in CALENDAR_COLUMNS],
                "target": [(f"target_next_day_{name}", name) for name in price_series],
            }
            columns = [
                (role, *column)
                for role, columns in columns_by_role.items()
                for column in columns
            ]
            for position, (role, name, base) in enumerate(columns, 1):
                yield {
                    "market_id": market,
                    "position": position,
                    "column_name": name,
                    "role": role,
                    "base_series": base,
                }

    @property
    def daily_transform_run(self):
        tables = (
            self.stream_clean_prices,
            self.stream_clean_weather,
            self.build_datasets,
        )
        prices, weather, features = (group_rows(rows, "market_id") for rows in tables)
        for market in group_rows(self.table("raw_documents"), "market_id"):
            feature_dates = set(group_rows(features[market], "date"))
            yield {
                "market_id": market,
                "run_date": date(2025, 12, 29),
                "clean_prices_rows": len(prices[market]),
                "clean_weather_rows": len(weather[market]),
                "features_rows": len(feature_dates),
                "feature_columns": (
                    36 + 10 * len(self.built_series[market]) if feature_dates else 0
                ),
                "first_date": min(feature_dates, default=None),
                "last_date": max(feature_dates, default=None),
                "validation_status": "passed" if feature_dates else "failed",
                "inference_rows": min(1, len(feature_dates)),
            }

    def _upserted(self, current_query, batch, merge_keys, value_cols):
        merged = {
            k: rows[0] | {"outcome": "untouched"}
            for k, rows in group_rows(self.sql(current_query), *merge_keys).items()
        }
        for k, (row,) in group_rows(batch, *merge_keys).items():
            incoming = pick(
                row, *merge_keys, *value_cols, "source_record_count", "fetched_at_utc"
            )
            existing = merged.get(k)
            if existing is None:
                merged[k] = incoming | {"outcome": "inserted"}
            else:
                should_replace = fetch_time_sort_key(incoming) >= fetch_time_sort_key(
                    existing
                )
                merged[k] = (
                    incoming | {"outcome": "replaced"}
                    if should_replace
                    else existing | {"outcome": "kept"}
                )
                merged[k]["source_record_count"] = (
                    existing["source_record_count"] + incoming["source_record_count"]
                )
        return list(merged.values())

    @property
    def upsert_prices(self):
        value_cols = [
            "product_key",
            "price_min",
            "price_max",
            "price_mid",
            "price_spread",
        ]
        return self._upserted(
            "current_prices",
            self.keyed_prices,
            ["market_id", "product_id", "date"],
            value_cols,
        )

    @property
    def upsert_weather(self):
        return self._upserted(
            "current_weather",
            self.stream_clean_weather,
            ["market_id", "date"],
            WEATHER_MEASURES,
        )

    @property
    def rebuilt_features(self):
        return list(
            build_long_features(
                build_history_series(self.upsert_prices, self.upsert_weather)
            )
        )

    @property
    def refresh_features(self):
        before = build_history_series(
            self.sql("current_prices"), self.sql("current_weather")
        )
        after = build_history_series(self.upsert_prices, self.upsert_weather)
        for row in build_long_features(after):
            old, new = (
                snapshot.get((row["market_id"], row["series"]), {})
                for snapshot in (before, after)
            )
            if row["date"] not in old:
                yield row | {"reason": "new"}
            elif any(
                old.get(row["date"] + n * ONE_DAY) != new.get(row["date"] + n * ONE_DAY)
                for n in range(-35, 2)
            ):
                yield row | {"reason": "affected"}

    @property
    def parse_scoring_requests(self):
        for request in self.table("scoring_requests"):
            body = (
                parse(request["request_text"])
                if request["content_type"] == "application/json"
                else None
            )
            for position, record in enumerate(
                items(body.get("instances", [body]) if isinstance(body, dict) else body)
            ):
                if isinstance(record, dict):
                    values = {
                        "date": parse_date(record.get("date")),
                        **{
                            name: parse_number(record.get(name))
                            for name in BASE_COLUMNS
                        },
                    }
                    yield pick(request, "request_id", "market_id", "run_date") | {
                        "position": position
                    } | values

    @cached_property
    def approved(self):
        approved_ids = {row["package_id"] for row in self.sql("latest_approved_model")}
        return {
            row["market_id"]: row
            for row in self.table("model_versions")
            if row["package_id"] in approved_ids
        }

    def _scored_records(self):
        for record in self.parse_scoring_requests:
            if model := self.approved.get(record["market_id"]):
                yield omit(record, *BASE_COLUMNS) | pick(
                    model, "version_no"
                ), predict_record(model, pick(record, *BASE_COLUMNS))

    @property
    def daily_scoring(self):
        return [
            row | {"target": t, "prediction": p}
            for row, scores in self._scored_records()
            for t, p in scores.items()
        ]

    @property
    def stream_scoring(self):
        return [
            row | {f"{t}_pred": scores.get(t) for t in TARGETS}
            for row, scores in self._scored_records()
        ]

    @property
    def evaluate_saved_model(self):
        modeling_rows = {
            (row["market_id"], row["date"]): row for row in self.sql("modeling_frame")
        }
        splits = group_rows(self.sql("holdout_split"), "market_id", "role")
        for model in self.table("model_versions"):
            market = model["market_id"]
            if rows := [
                modeling_rows[market, row["date"]]
                for row in splits[market, "validation"]
            ]:
                scored, metrics = [
                    (row, predict_record(model, pick(row, *BASE_COLUMNS)))
                    for row in rows
                ], {}
                for target in TARGETS:
                    residuals = [
                        row[target] - scores[target]
                        for row, scores in scored
                        if scores.get(target) is not None
                    ]
                    if len(residuals) == len(rows):
                        metrics[target] = fmean(map(abs, residuals)), math.sqrt(
                            fmean(r**2 for r in residuals)
                        )
                if len(metrics) == len(TARGETS):
                    metrics["overall"] = tuple(
                        map(fmean, zip(*metrics.values(), strict=True))
                    )
                row_counts = {
                    "train_rows": len(splits[market, "train"]),
                    "validation_rows": len(rows),
                }
                for target in [*TARGETS, "overall"]:
                    mae, rmse = metrics.get(target, (None, None))
                    version = pick(model, "package_id", "market_id", "version_no")
                    yield version | row_counts | {
                        "target": target,
                        "mae": mae,
                        "rmse": rmse,
                    }

    @property
    def batch_inference_run(self):
        active_ids = {
            row["package_id"]
            for row in self.sql("apply_version_decisions")
            if row["in_use"]
        }
        scoring_inputs = group_rows(self.sql("export_scoring_input"), "market_id")
        for model in self.table("model_versions"):
            for row in (
                scoring_inputs[model["market_id"]]
                if model["package_id"] in active_ids
                else []
            ):
                scores = predict_record(model, pick(row, *BASE_COLUMNS))
                metadata = pick(row, "market_id", "run_date", "date", "row_id") | pick(
                    model, "package_id", "version_no"
                )
                predictions = {
                    f"{target}_pred": scores.get(target) for target in TARGETS
                }
                yield metadata | predictions | {
                    "model_group": f"prices-{row['market_id']}"
                }

    @property
    def validation_findings(self):
        observed_series = {
            (row["market_id"], f"price_{row['product_key']}")
            for row in self.sql("current_prices")
        }
        statuses = {
            row["market_id"]: row["market_status"]
            for row in self.sql("validation_report")
        }
        next_day_targets = [
            pick(r, "market_id", "series", "target_value")
            for r in self.sql("lead_targets")
            if r["horizon_days"] == 1
        ]
        null_counts = defaultdict(
            lambda: defaultdict(int, dict.fromkeys(["date", *CALENDAR_COLUMNS], 0))
        )
        for row in [
            *self.sql("forward_fill"),
            *self.sql("lag_features"),
            *self.sql("rolling_means"),
            *next_day_targets,
        ]:
            market, series = row["market_id"], row["series"]
            if (market, series) in observed_series or not series.startswith("price_"):
                aliases = {
                    "filled_value": series,
                    "target_value": f"target_next_day_{series}",
                }
                for field, value in omit(row, "market_id", "series", "date").items():
                    null_counts[market][aliases.get(field, f"{series}_{field}")] += (
                        value is None
                    )
        required = {
            *BASE_COLUMNS,
            *TARGETS,
            "year",
            "month",
            "day_of_week",
            "is_weekend",
        }
        for market, counts in null_counts.items():
            for name in required | set(counts):
                naming_error = (
                    "invalid_name"
                    if not re.fullmatch("[a-z][a-z0-9_]*", name)
                    else None
                )
                yield {
                    "market_id": market,
                    "column_name": name,
                    "is_required": name in required,
                    "null_count": counts.get(name),
                    "fault": naming_error if name in counts else "missing_required",
                    "market_status": statuses[market],
                }

    @property
    def pending_version_review(self):
        overall_metrics = group_rows(self.evaluate_saved_model, "target")["overall"]
        mae_by_version = {
            (row["market_id"], row["version_no"]): row["mae"] for row in overall_metrics
        }
        for model in group_rows(self.table("model_versions"), "approval_status")[
            "PendingManualApproval"
        ]:
            active_version = get_nested(
                self.approved.get(model["market_id"]), "version_no"
            )
            mae, active_mae = (
                mae_by_version.get((model["market_id"], v))
                for v in (model["version_no"], active_version)
            )
            comparison = {
                "version_in_use": active_version,
                "mae_in_use": active_mae,
                "improves": None if None in (mae, active_mae) else mae < active_mae,
            }
            yield pick(model, "package_id", "market_id", "version_no") | {
                "mae": mae
            } | comparison

    @property
    def recursive_week_forecast(self):
        for market, rows in group_rows(self.sql("feature_table"), "market_id").items():
            latest = max(rows, key=lambda row: row["date"])
            model = self.approved.get(market)
            record = pick(latest, *BASE_COLUMNS)
            for step in range(1, 8) if model else []:
                scores = predict_record(model, record)
                record |= {
                    target.removeprefix("target_next_day_"): scores.get(target)
                    for target in TARGETS
                }
                row = pick(model, "market_id", "version_no") | {
                    "step": step,
                    "forecast_date": latest["date"] + step * ONE_DAY,
                }
                yield from (
                    row | {"target": target, "prediction": scores.get(target)}
                    for target in TARGETS
                )

    @property
    def daily_cycle(self):
        for market, rows in group_rows(self.build_datasets, "market_id").items():
            model, rows_by_date, pct_errors = (
                self.approved.get(market),
                group_rows(rows, "date"),
                defaultdict(list),
            )
            scoring_dates = sorted(rows_by_date)[-30:] if model else []
            for day in scoring_dates:
                feature_rows = [
                    row for row in rows_by_date[day] if row["series"] in BASE_COLUMNS
                ]
                scores = predict_record(
                    model, {row["series"]: row["filled_value"] for row in feature_rows}
                )
                for row in feature_rows:
                    actual = row["target_next_day"]
                    predicted = scores.get("target_next_day_" + row["series"])
                    if actual and predicted is not None:
                        pct_errors[row["series"]].append(
                            100 * abs((actual - predicted) / actual)
                        )
            overall_mape = mean(map(mean, pct_errors.values()))
            yield {
                "market_id": market,
                "run_date": date(2025, 12, 29),
                "version_no": get_nested(model, "version_no"),
                "scored_rows": len(scoring_dates),
                "overall_mape": overall_mape,
                "status": (
                    "no_model"
                    if not model
                    else "skipped" if overall_mape is None else "published"
                ),
                "alarm": (overall_mape or 0) > 12,
            }

    @cached_property
    def runs(self):
        runs = defaultdict(
            lambda: {"manifest": [], "files": 0, "malformed": 0, "predictions": []}
        )
        for row in sorted(
            self.table("scoring_manifests"),
            key=lambda r: (r["row_id"], r["feature_date"]),
        ):
            runs[row["market_id"], row["run_date"]]["manifest"].append(
                row["feature_date"]
            )
        for file in sorted(self.table("prediction_files"), key=lambda f: f["file_key"]):
            run = runs[file["market_id"], file["run_date"]]
            is_output = file["file_key"].endswith(".out")
            run["files"] += is_output
            for line_no, line in enumerate(
                file["file_text"].split("\n") if is_output else [], 1
            ):
                run["malformed"] += bool(line.strip(" \t\r")) and not isinstance(
                    parse(line), dict
                )
                for position, element in enumerate(
                    items(get_nested(parse(line), "predictions"))
                ):
                    location = {
                        "prediction_no": len(run["predictions"]),
                        "line_no": line_no,
                        "position": position,
                    }
                    values = {
                        target: parse_number(get_nested(element, target))
                        for target in TARGETS
                    }
                    run["predictions"].append(
                        omit(file, "file_text") | location | values
                    )
        return runs

    @property
    def parse_prediction_files(self):
        return [row for run in self.runs.values() for row in run["predictions"]]

    @property
    def curation_audit(self):
        for (market, run_date), run in self.runs.items():
            failure_conditions = {
                "no_output": not run["files"],
                "no_manifest": not run["manifest"],
                "malformed": run["malformed"],
                "count_mismatch": len(run["predictions"]) != len(run["manifest"]),
            }
            yield {
                "market_id": market,
                "run_date": run_date,
                "manifest_rows": len(run["manifest"]),
                "output_files": run["files"],
                "prediction_rows": len(run["predictions"]),
                "malformed_lines": run["malformed"],
                "status": next(
                    (status for status, failed in failure_conditions.items() if failed),
                    "ok",
                ),
            }

    @property
    def curate_predictions(self):
        for audit in group_rows(self.curation_audit, "status")["ok"]:
            run = self.runs[audit["market_id"], audit["run_date"]]
            row = pick(audit, "market_id", "run_date") | {
                "model_group": f"prices-{audit['market_id']}"
            }
            for feature_date, predictions in zip(
                run["manifest"], run["predictions"], strict=True
            ):
                yield row | {"date": feature_date} | {
                    f"{target}_pred": predictions[target] for target in TARGETS
                }

    @property
    def publish_curated_runs(self):
        existing_rows = [
            omit(row, "feature_date")
            | {"date": row["feature_date"], "origin": "kept"}
            | {
                f"{target}_pred": parse_number(row[f"{target}_pred"])
                for target in TARGETS
            }
            for row in self.table("forecasts")
        ]
        runs = dict(group_rows(existing_rows, "market_id", "run_date"))
        for run_key, rows in group_rows(
            self.curate_predictions, "market_id", "run_date"
        ).items():
            runs[run_key] = [
                row | {"origin": "replaced" if run_key in runs else "added"}
                for row in rows
            ]
        latest_run_dates = dict(sorted(runs))
        return [
            row | {"is_latest": row["run_date"] == latest_run_dates[market]}
            for (market, _), rows in runs.items()
            for row in rows
        ]
