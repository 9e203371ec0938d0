"""Extract terms and templates from free-text comments in any Unicode script."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of at least three letters or combining marks.
_TERM_PATTERN = r"[\p{L}\p{M}]{3,}+"
# A word containing an ASCII digit, such as a case number.
_WORD_WITH_DIGIT_PATTERN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def folded(text: Column) -> Column:
    """Lowercase text and normalize it to Unicode NFC.

    Spark has no normalization function, so this calls its bundled ICU library.
    Spark allows such a call only in a projection: select the result before using it.
    """
    lowercased = F.lower(text)
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), lowercased, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(
        lowercased
    )


def terms(text: Column) -> Column:
    """Extract the distinct terms from text normalized by ``folded``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0))


def template(text: Column) -> Column:
    """Mask words containing a digit with ``#`` and collapse whitespace.

    Expects text normalized by ``folded``. Returns null for blank text.
    """
    masked = F.regexp_replace(text, _WORD_WITH_DIGIT_PATTERN, "#")
    return F.nullif(F.trim(F.regexp_replace(masked, r"\s+", " ")), F.lit(""))
