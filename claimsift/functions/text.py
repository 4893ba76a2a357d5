"""Placeholder detection and text normalization for categorical values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that upstream sources use for missing values.
PLACEHOLDERS = ("", "?", "NA")


def is_placeholder(text: Column) -> Column:
    """Check whether the trimmed text is a missing-value placeholder."""
    return F.trim(text).isin(*PLACEHOLDERS)


def fold(text: Column) -> Column:
    """Trim the text, normalize it to Unicode NFC and convert it to lowercase.

    Spark has no NFC normalization function, but bundles the ICU library for its collations. The
    ``UNICODE`` collation makes lowercasing independent of the JVM locale.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    normalized = F.java_method(normalizer, F.lit("compose"), F.trim(text), F.lit(False))
    lowercased = F.collate(F.lower(F.collate(normalized, "UNICODE")), "UTF8_BINARY")
    return F.when(text.isNotNull(), lowercased)
