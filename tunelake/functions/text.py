"""String expressions for log lines, names and user agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelake.functions.values import to_column

_TIMESTAMP_PREFIX_PATTERN = r"\A(-?[0-9]{1,19})\t"


def is_blank(line: Column | str) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return to_column(line).rlike(r"\A[ \t]*+\z")


def extract_timestamp_prefix(line: Column | str) -> Column:
    """Return the line's tab-delimited timestamp prefix, or null if it has none."""
    return F.regexp_extract(line, _TIMESTAMP_PREFIX_PATTERN, 1).try_cast("long")


def strip_timestamp_prefix(line: Column | str) -> Column:
    """Remove the leading timestamp and tab from a line."""
    return F.regexp_replace(line, _TIMESTAMP_PREFIX_PATTERN, "")


def preserve_leading_bom(line: Column | str) -> Column:
    """Prepend a newline to an output line that starts with a byte-order mark (BOM).

    Spark's text reader would otherwise strip the BOM from the first line of a file.
    """
    line = to_column(line)
    return F.when(line.startswith("\ufeff"), F.concat(F.lit("\n"), line)).otherwise(
        line
    )


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to Unicode NFC, lowercase and trim it, and collapse repeated spaces."""
    text = to_column(name)
    # Spark has no NFC function but bundles ICU. Skip the call for ASCII-only text.
    nfc_text = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    text = F.when(F.octet_length(text) > F.length(text), nfc_text).otherwise(text)
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def platform(user_agent: Column | str) -> Column:
    """Return the first token in a user agent's parentheses, lowercased, or `unknown`."""
    token = F.lower(F.trim(F.regexp_extract(user_agent, r"\A[^(]*+\(([^;)]*+)[;)]", 1)))
    return F.coalesce(F.nullif(token, F.lit("")), F.lit("unknown")).alias("platform")
