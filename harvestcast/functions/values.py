"""Numbers, days and times read from text. No result depends on the session's time zone."""

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
BYTE_ORDER_MARK = "\N{BOM}"

# Accepted spellings of numbers, days and times.
NUMBER_PATTERN = r"\A *-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)? *\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a costly `value` once per row, however often `body` mentions it."""
    return F.transform(F.array(value), body)[0]


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column behind a generator, so that later filters don't compute it again."""
    return rows.withColumn(name, F.explode(F.array(value)))


def finite_or_null_sql(name: str) -> str:
    """`finite` of a column, as SQL text."""
    return f"if(abs(`{name}`) < double('inf'), `{name}`, NULL)"


def finite_or_null(value: Column | str) -> Column:
    """The number, or null if it is NaN or infinite."""
    return (
        F.expr(finite_or_null_sql(value))
        if isinstance(value, str)
        else F.when(F.abs(value) < float("inf"), value)
    )


def to_double_array(columns: Iterable[str]) -> Column:
    """The given columns as one array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})").cast(
        "array<double>"
    )


def explode_columns(columns: Iterable[str]) -> Column:
    """A (name, value) row per column. Unlike `unpivot`, this keeps the rows' partitioning usable."""
    entries = ", ".join(f"'{name}', `{name}`" for name in columns)
    return F.explode(F.expr(f"map({entries})"))


def strip_byte_order_mark(text: Column) -> Column:
    """The text without one leading byte order mark."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def parse_number(text: Column) -> Column:
    """A finite number written as in JSON, with optional outer spaces; otherwise null."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """The day as written in `YYYY-MM-DD`, alone or followed by `T` or a space; otherwise null."""
    return F.when(
        text.rlike(DATE_PATTERN + r"(?:[T ]|\z)"), text.substr(1, 10).try_cast("date")
    )


def parse_date_strict(text: Column) -> Column:
    """The day of a text that is `YYYY-MM-DD` and nothing more; otherwise null."""
    return F.when(text.rlike(DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """The instant of an ISO 8601 text, taken as UTC if it names no offset; otherwise null."""
    as_if_utc = F.regexp_replace(text, rf"({TIME_PATTERN}).*", "$1Z").try_cast(
        "timestamp"
    )
    minutes_ahead = (
        F.regexp_substr(text, F.lit(UTC_OFFSET_PATTERN))
        .try_cast("interval hour to minute")
        .cast("bigint")
    )
    instant = F.timestamp_micros(
        F.unix_micros(as_if_utc) - F.coalesce(minutes_ahead, F.lit(0)) * 60_000_000
    )
    return F.when(
        text.rlike(rf"{DATE_PATTERN}{TIME_PATTERN}(?:Z|{UTC_OFFSET_PATTERN})?\z"),
        instant,
    )


def epoch_period_index(instant: Column | str, seconds: int) -> Column:
    """Which period of the given length an instant falls in, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def add_duration(instant: Column | str, span: timedelta) -> Column:
    """The instant that much elapsed time later, whatever clocks do meanwhile."""
    return F.timestamp_micros(
        F.unix_micros(instant) + span // timedelta(microseconds=1)
    )


def to_utc_date(instant: Column | str) -> Column:
    """The day of an instant in UTC."""
    return F.date_from_unix_date(
        epoch_period_index(instant, SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(instant: Column | str) -> Column:
    """An instant in UTC as `YYYY-MM-DDTHH:MM:SS`, fractions of a second cut off."""
    epoch = F.expr("timestamp_ntz '1970-01-01 00:00:00'")
    wall_clock = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
    return F.replace(wall_clock.cast("string"), F.lit(" "), F.lit("T"))


def month_partition_columns(day: Column | str = "date") -> dict[str, Column]:
    """The `year` and `month` by which stored tables are partitioned."""
    return {"year": F.year(day), "month": F.month(day)}


def mean_ignoring_nulls(*columns: Column | str) -> Column:
    """The plain mean of those columns that are not null; null if all are."""
    present = F.array_compact(F.array(*columns))
    total = F.aggregate(present, F.lit(0.0), lambda so_far, value: so_far + value)
    return F.try_divide(total, F.size(present))
