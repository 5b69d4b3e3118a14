"""Text helpers: case- and trailing-space-insensitive keys, widths, LIKE.

The audited server compares names ignoring case and trailing spaces. Spark
compares bytes, so every comparison, grouping and sort goes through
``norm_key`` and every displayed value is the smallest raw spelling of its
group (``min``), which keeps results deterministic.

Server-style LIKE patterns (``%``, ``_``, ``[set]``, ``[^set]``, no escape
character) are translated once, on the driver, into anchored Java regular
expressions; Spark's own LIKE has no character sets and treats a backslash as
an escape.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: Column | str) -> Column:
    """Comparison key: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def first_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (code points); NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def last_chars(c: Column | str, n: int) -> Column:
    """The last ``n`` characters (code points); shorter values are kept whole."""
    c = _col(c)
    return F.when(F.char_length(c) <= n, c).otherwise(F.substring(c, -n, n))


# Characters with a meaning in Java regular expressions, outside and inside
# a character class.
_REGEX_SPECIAL = set("\\.[]{}()<>*+-=!?^$|&")


def regex_quote(text: str) -> str:
    """Quote ``text`` so a Java regex matches it literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)


def _class_body(body: str) -> str:
    out = []
    for ch in body:
        if ch in "\\[]&^":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def like_to_regex_body(pattern: str) -> str:
    """Unanchored regex body for one server-style LIKE pattern."""
    out: list[str] = []
    i = 0
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            close = pattern.find("]", i + 1)
            if close == -1 or close == i + 1:
                out.append(regex_quote(ch))
            else:
                body = pattern[i + 1 : close]
                negate = body.startswith("^") and len(body) > 1
                if negate:
                    body = body[1:]
                out.append(("[^" if negate else "[") + _class_body(body) + "]")
                i = close
        else:
            out.append(regex_quote(ch))
        i += 1
    return "".join(out)


def like_to_regex(patterns: str | Iterable[str], lower: bool = True) -> str:
    """One anchored regex matching any of the LIKE ``patterns``.

    With ``lower`` the patterns are lower-cased, for matching against a
    lower-cased value (case-insensitive LIKE).
    """
    if isinstance(patterns, str):
        patterns = [patterns]
    bodies = [like_to_regex_body(p.lower() if lower else p) for p in patterns]
    if not bodies:
        raise ValueError("at least one pattern is needed")
    return "(?s)\\A(?:" + "|".join(bodies) + ")\\z"


def like_column_to_regex(pattern: Column) -> Column:
    """``like_to_regex`` for a column of patterns, without lower-casing them."""
    parts = F.regexp_extract_all(pattern, F.lit(r"\[[^\]]+\]|[\s\S]"), F.lit(0))
    inside = lambda body: F.regexp_replace(body, r"([\\\[\]&^])", r"\\$1")

    def translated(part: Column) -> Column:
        body = F.substring(part, 2, 1 << 30)
        body = F.left(body, F.char_length(body) - 1)
        negated = body.startswith("^") & (F.char_length(body) > 1)
        a_set = F.when(negated, F.concat(F.lit("[^"), inside(F.substring(body, 2, 1 << 30)))).otherwise(
            F.concat(F.lit("["), inside(body))
        )
        return (
            F.when(part == "%", ".*")
            .when(part == "_", ".")
            .when(F.char_length(part) > 2, F.concat(a_set, F.lit("]")))
            .otherwise(F.regexp_replace(part, r"([\\.\[\]{}()<>*+\-=!?^$|&])", r"\\$1"))
        )

    return F.concat(F.lit("(?s)\\A(?:"), F.array_join(F.transform(parts, translated), ""), F.lit(")\\z"))


def _simple_like(value: Column, pattern: str) -> Column | None:
    """A plain string test for patterns whose only wildcards are a leading
    or trailing ``%`` (prefix, suffix, substring or equality), else None."""
    if "_" in pattern or "[" in pattern:
        return None
    lead, trail = pattern.startswith("%"), pattern.endswith("%") and len(pattern) > 1
    core = pattern[1 if lead else 0 : len(pattern) - 1 if trail else len(pattern)]
    if "%" in core:
        return None
    if lead and trail:
        return value.contains(core)
    if lead:
        return value.endswith(core)
    if trail:
        return value.startswith(core)
    return value == F.lit(core)


def like_match(
    c: Column | str,
    patterns: str | Iterable[str],
    ignore_case: bool = True,
    rtrim_value: bool = False,
) -> Column:
    """Server-style LIKE of a column against one or more literal patterns.

    Prefix, suffix, substring and exact patterns become plain string tests;
    the rest become one anchored regular expression. NULL values give NULL,
    as in SQL.
    """
    value = _col(c)
    if rtrim_value:
        value = F.rtrim(value)
    if ignore_case:
        value = F.lower(value)
    pats = [patterns] if isinstance(patterns, str) else list(patterns)
    pats = [p.lower() if ignore_case else p for p in pats]
    tests, rest = [], []
    for p in pats:
        t = _simple_like(value, p)
        if t is None:
            rest.append(p)
        else:
            tests.append(t)
    if rest:
        tests.append(value.rlike(like_to_regex(rest, lower=False)))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


_FOLD = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def group_ignoring_case(
    df,
    keys: Iterable[str],
    text_keys: Iterable[str],
    aggs: dict[str, tuple[str, str | None]],
):
    """Group by ``keys`` as they are and ``text_keys`` ignoring case and
    trailing spaces, showing each text key's smallest raw spelling.

    ``aggs`` maps an output column to ``(function, input column)`` with
    function ``count`` (rows; input ignored), ``sum``, ``max`` or ``min``.

    Runs in two steps. The first groups by the exact spellings with only
    fixed-width aggregates, so Spark hash-aggregates it with map-side
    partial aggregation however hot a key is. The second folds spellings of
    one name together; picking the smallest spelling needs a string
    aggregate, which Spark can only sort-aggregate, but by then there is one
    row per distinct spelling instead of one per input row.
    """
    keys, text_keys = list(keys), list(text_keys)
    first_aggs = []
    for name, (func, col) in aggs.items():
        if func == "count":
            first_aggs.append(F.count(F.lit(1)).alias(name))
        else:
            first_aggs.append(_FOLD[func](col).alias(name))
    exact = df.groupBy(*keys, *text_keys).agg(*first_aggs)
    folded = exact.groupBy(*keys, *[norm_key(c).alias(f"_k_{c}") for c in text_keys]).agg(
        *[F.min(c).alias(c) for c in text_keys],
        *[_FOLD[func](name).alias(name) for name, (func, _) in aggs.items()],
    )
    return folded.select(*keys, *text_keys, *aggs)
