import re

import pytest

from pyspark.sql import functions as F

from auditlens.functions.text import like_match, like_to_regex, like_to_regex_body


def java_like(value: str, pattern: str) -> bool:
    # Python's re agrees with Java regex on the constructs the translation emits.
    rx = like_to_regex(pattern).replace("\\A", "^").replace("\\z", "$")
    return re.search(rx, value.lower()) is not None


@pytest.mark.parametrize(
    "value,pattern,expected",
    [
        ("CORP\\bob", "corp\\b%", True),
        ("CORP\\bob", "corp\\[a-c]ob", True),
        ("CORP\\dob", "corp\\[a-c]ob", False),
        ("CORP\\dob", "corp\\[^a-c]ob", True),
        ("corp\\grp_dba", "corp\\grp[_]dba", True),
        ("corp\\grpxdba", "corp\\grp[_]dba", False),
        ("corp\\grpxdba", "corp\\grp_dba", True),
        ("MonitorAgent 7.1", "monitoragent 7._", True),
        ("MonitorAgent 7.10", "monitoragent 7._", False),
        ("SQLAgent - TSQL JobStep (Job 0x3F2A9C01 : Step 1)", "SQLAgent - TSQL JobStep (Job 0x[0-9A-F]%", True),
        ("SQLAgent - TSQL JobStep (Job 0xZZ : Step 1)", "SQLAgent - TSQL JobStep (Job 0x[0-9A-F]%", False),
        ("a.b", "a.b", True),
        ("axb", "a.b", False),
        ("50%", "50[%]", True),
        ("50x", "50[%]", False),
        ("[x", "[x", True),
        ("line1\nline2", "line1%", True),
        ("Éléments", "él%", True),
    ],
)
def test_like_translation(value, pattern, expected):
    assert java_like(value, pattern) is expected


def test_like_alternation_is_anchored():
    rx = like_to_regex(["ws1", "ws2%"])
    assert rx.startswith("(?s)\\A(?:") and rx.endswith(")\\z")
    assert like_to_regex_body("a%b_") == "a.*b."


def test_plain_string_shortcuts_agree_with_the_regex(spark):
    values = ["MonitorAgent 7.1", "monitoragent", "xMonitorAgent", "abc", "ABC ", "", None, "a%b", "line\nbreak"]
    patterns = ["monitoragent%", "%agent%", "%7.1", "abc", "a%b", "%", "%%", "line%", "a[%]b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for p in patterns:
        fast = like_match("v", p, rtrim_value=True)
        slow = F.lower(F.rtrim("v")).rlike(like_to_regex(p))
        rows = df.select(fast.alias("f"), slow.alias("s")).collect()
        assert [r["f"] for r in rows] == [r["s"] for r in rows], p
