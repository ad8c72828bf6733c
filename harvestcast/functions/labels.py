"""Label cleaning in the JVM: encoding repair, Unicode normalisation and series key generation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTF-8 lead bytes of Latin letters, punctuation and Thai, incorrectly decoded as Windows-1252.
MOJIBAKE_PATTERN = "Â|Ã|â|à¸|à¹"
# Unicode whitespace and the four ASCII separators.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
# Spark has no normalisation function, but ships ICU for its collations.
NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"

# Windows-1252 is Latin-1 with printable characters in place of most control characters from 0x80 to 0x9f.
CP1252_EXTRA_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
LATIN1_CONTROLS = CP1252_EXTRA_CHARS.encode("cp1252").decode("latin-1")
NON_CP1252_PATTERN = rf"[^\x00-\x7f\xa0-\xff{CP1252_EXTRA_CHARS}]"


def repair_encoding(text: Column) -> Column:
    """Repair one level of mojibake (UTF-8 decoded as Windows-1252), leaving other text unchanged."""
    is_mojibake = text.rlike(MOJIBAKE_PATTERN) & ~text.rlike(NON_CP1252_PATTERN)
    repaired = F.encode(
        F.translate(text, CP1252_EXTRA_CHARS, LATIN1_CONTROLS), "ISO-8859-1"
    ).cast("string")
    return F.coalesce(F.when(is_mojibake, F.try_validate_utf8(repaired)), text)


def _normalise_text(text: Column) -> Column:
    """Repair encoding, apply NFKC and collapse whitespace. Null becomes an empty string."""
    normalised = F.reflect(
        F.lit(NORMALIZER_CLASS),
        F.lit("compose"),
        F.coalesce(repair_encoding(text), F.lit("")),
        F.lit(True),
    )
    return F.trim(F.regexp_replace(normalised, WHITESPACE_PATTERN, " "))


def clean_label(label: Column | str) -> Column:
    """Repair encoding, apply NFKC and collapse whitespace; return null if the result is empty."""
    text = F.col(label) if isinstance(label, str) else label
    # Unlike nullif, this evaluates its argument only once.
    return F.get(F.array_remove(F.array(_normalise_text(text)), ""), 0)


def to_series_key(name: Column) -> Column:
    """Convert a product name to a snake_case key, e.g. 'Long Bean*' to long_bean."""
    ascii_only = F.regexp_replace(_normalise_text(name), r"[^\x00-\x7f]+", "")
    lower_case = F.translate(ascii_only, ascii_uppercase, ascii_lowercase)
    series_key = F.array_join(
        F.regexp_extract_all(lower_case, F.lit("[a-z0-9]+"), 0), "_"
    )
    return F.regexp_replace(series_key, r"\A\z", "unnamed")
