"""Parse CSV text stored in a string column.

Spark's CSV reader uses one header for all files and does not track record numbers, and `from_csv` parses
only a single record. Dictionary files each have their own header, and their record order matters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field may start with a quoted section, which can contain commas, doubled quotes and line breaks.
QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
FIELD_PATTERN = rf"(?:{QUOTED_FIELD_PATTERN})?+[^,\r\n]*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into ordered records, including the header, without line terminators."""
    return F.regexp_extract_all(
        text, F.lit(rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r\n|\r|\n|\z)"), 1
    )


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, rf"\A{QUOTED_FIELD_PATTERN}", 1),
            F.lit('""'),
            F.lit('"'),
        )
        return F.concat(
            unescaped, F.regexp_replace(field, rf"\A{QUOTED_FIELD_PATTERN}", "")
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), 1
        ),
        unquote,
    )
