"""Column helpers shared by the operators."""

from auditlens.functions.text import (
    first_chars,
    last_chars,
    like_to_regex,
    like_match,
    norm_key,
    regex_quote,
)
from auditlens.functions.time import hour_floor, ntz_lit, one_year_before

__all__ = [
    "first_chars",
    "last_chars",
    "like_to_regex",
    "like_match",
    "norm_key",
    "regex_quote",
    "hour_floor",
    "ntz_lit",
    "one_year_before",
]
