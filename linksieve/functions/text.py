"""Tokenize text and truncate it for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_PATTERN = "[a-z0-9_]+"
ELLIPSIS = "..."


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokenize_url(url: Column | str = "url") -> Column:
    """Extract runs of ASCII letters, digits and underscores from the lowercased URL, in order.

    The URL is not parsed or percent-decoded. A null URL produces an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(lower_case(url), F.lit(TERM_PATTERN), 0), F.array()
    )


def non_null_terms(tokens: Column | str) -> Column:
    """Return the non-null tokens unchanged, or an empty array for null input."""
    return F.coalesce(F.array_compact(tokens), F.array())


def split_words(text: Column | str) -> Column:
    """Split text on each space. Joining the tokens with spaces restores the original text."""
    return F.split(text, " ", -1)


def truncate_text(text: Column, width: int) -> Column:
    """Limit text to ``width`` code points, ending with an ellipsis if it was truncated."""
    if width <= len(ELLIPSIS):
        raise ValueError(f"width must exceed {len(ELLIPSIS)}, got {width}")
    truncated = F.concat(F.substring(text, 1, width - len(ELLIPSIS)), F.lit(ELLIPSIS))
    return F.when(F.length(text) > width, truncated).otherwise(text)
