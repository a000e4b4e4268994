"""Column expressions for normalizing identifiers and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. The built-in ``trim`` leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_id(text: Column | str) -> Column:
    """Strip an identifier, returning null if the result is empty, ``nan`` or ``none`` (case-insensitive)."""
    stripped = strip(text)
    return F.when(
        (F.octet_length(stripped) > 4) | ~stripped.rlike("(?i)^(nan|none)?$"), stripped
    )


def split_upper_words(text: Column | str) -> Column:
    """Uppercase the text and split it on whitespace. Punctuation stays attached to its word."""
    return F.regexp_extract_all(F.upper(text), F.lit(f"[^{WHITE_SPACE}]+"), 0)
