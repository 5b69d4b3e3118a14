"""What counts as white space and as a word, in Spark SQL and in Python tasks.

White space is the six ASCII characters that ``bytes.split()`` splits on:
space, tab, line feed, vertical tab, form feed and carriage return. All other
characters, no-break spaces included, belong to words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# A run of white space that is not already one plain space.
_UNEVEN_SPACE = rf"[\x09-\x0D]{SPACE}*|\x20{SPACE}+"


def one_space(text: Column) -> Column:
    """The text with each run of white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
