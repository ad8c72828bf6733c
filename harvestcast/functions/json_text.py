"""JSON parsing in the JVM that enforces strict syntax but tolerates schema mismatches.

`from_json` ignores text after the first value and cannot distinguish `true` from `"true"`. Text is
therefore parsed to a variant, which callers cast to a declared schema. A field of the wrong
type then becomes null without invalidating the rest of the document.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestcast.functions.values import evaluate_once, strip_byte_order_mark

# Starting at the previous match, skip strings and other text up to the next unquoted NaN or Infinity.
NON_FINITE_LITERAL_PATTERN = (
    r'\G((?:[^"NI-]++|-(?![NI])|"(?:[^"\\]++|\\.)*+")*+)(?:NaN|-?Infinity)'
)
# Variant types of strings and integers; integers beyond 64 bits are decimals.
STRING_OR_INTEGER_TYPE_PATTERN = r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23]\d),0\))\z"


def _replace_non_finite_with_null(text: Column) -> Column:
    maybe_non_finite = text.contains("NaN") | text.contains("Infinity")
    return F.when(
        maybe_non_finite, F.regexp_replace(text, NON_FINITE_LITERAL_PATTERN, "$1null")
    ).otherwise(text)


def parse_value(text: Column) -> Column:
    """Parse text containing exactly one JSON value to a variant; otherwise return null.

    Unquoted NaN and Infinity parse as JSON null. To detect trailing content, the text is wrapped in an
    array with its hash as a sentinel, which is the second element only if nothing else follows the value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        _replace_non_finite_with_null(text),
        F.lit(","),
        sentinel.cast("string"),
        F.lit("]"),
    )

    def extract_single_value(items: Column) -> Column:
        is_single_value = (F.size(items) == 2) & (
            F.get(items, 1).try_cast("bigint") == sentinel
        )
        return F.when(is_single_value, F.get(items, 0))

    return evaluate_once(
        F.try_parse_json(wrapped).try_cast("array<variant>"), extract_single_value
    )


def parse_document(text: Column) -> Column:
    """Parse JSON like `parse_value`, allowing a leading byte order mark."""
    return evaluate_once(strip_byte_order_mark(text), parse_value)


def variant_to_string(value: Column) -> Column:
    """Cast a string or integer variant to a string; return null for other types."""
    return F.when(
        F.schema_of_variant(value).rlike(STRING_OR_INTEGER_TYPE_PATTERN),
        value.cast("string"),
    )
