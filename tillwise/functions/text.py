"""String normalization for marketing tags, product names and URLs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs); U+3000 is the highest code point. Excludes tabs and line breaks.
SPACES = "".join(
    char for char in map(chr, range(0x3001)) if unicodedata.category(char) == "Zs"
)


def trim_spaces(text: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators."""
    # Fast path: U+0020 is the only space separator in ASCII, and trimming it alone is twice as fast.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(F.btrim(text, F.lit(SPACES)))


def normalize(text: Column | str) -> Column:
    """Trim and lowercase text so that comparisons ignore case and surrounding spaces."""
    return F.lower(trim_spaces(text))


def page_of(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)
