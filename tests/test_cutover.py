"""Migration reports on a few hosts worked out by hand."""

import pytest

from auditlens.operators import cutover
from auditlens.schemas import INSTANCE_TRACE_SCHEMA, SHARE_CONFIG_SCHEMA
from tests.rows import trace_row, ts

AS_OF = "2025-01-15"


@pytest.fixture(scope="module")
def host_map(spark):
    names = ["sqlold1.corp", "SQLOLD2.corp", "sqlold3.corp", "sqlold4.corp", "sqlold12.corp", "sqlold3.other"]
    return spark.createDataFrame([(n, "new-" + n, "corp") for n in names], "source_fqdn string, target_fqdn string, target_domain string")


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        ("SQLOLD1", trace_row(host="sqlold2 ", start="2024-12-30 00:10:00")),  # a Monday
        ("sqlold3", trace_row(host="SQLOLD2", start="2025-01-05 23:10:00")),  # a Sunday
        ("sqlold4", trace_row(host="sqlold1", start="2023-12-01 10:00:00")),  # too long ago
        ("sqlold4", trace_row(host="sqlold4", login="CORP\\own")),
        ("sqlold4", trace_row(host="MON01", login="CORP\\watch")),
        ("sqlold4", trace_row(host="ws1", login="NT SERVICE\\x", database="dba_admin")),
        ("sqlold12", trace_row(host="unmapped", login="corp\\ANN")),
        ("sqlold12", trace_row(host="unmapped", login="CORP\\ann ", start="2024-07-01 10:30:00")),
        ("unmapped", trace_row(host="sqlold12")),
    ]
    return spark.createDataFrame([(host, *row) for host, row in rows], INSTANCE_TRACE_SCHEMA)


def test_groups_follow_links_in_both_directions(host_map, events):
    found = {r["source_fqdn"]: (r["group_name"], r["group_hosts"]) for r in cutover.migration_groups(host_map, events, AS_OF).collect()}
    joined = ("sqlold1", 4)
    assert found == {
        "sqlold1.corp": joined, "SQLOLD2.corp": joined, "sqlold3.corp": joined, "sqlold3.other": joined,
        "sqlold4.corp": ("sqlold4", 1), "sqlold12.corp": ("sqlold12", 1),
    }


def test_a_long_chain_of_hosts_is_one_group(spark):
    n = 40
    hosts = spark.createDataFrame([(f"h{k:02}.corp", "t", "d") for k in range(n)], "source_fqdn string, target_fqdn string, target_domain string")
    links = spark.createDataFrame([(f"h{k:02}", *trace_row(host=f"H{k + 1:02}")) for k in range(n - 1)], INSTANCE_TRACE_SCHEMA)
    found = cutover.migration_groups(hosts, links, AS_OF).select("group_name", "group_hosts").distinct().collect()
    assert [tuple(r) for r in found] == [("h00", n)]


def test_the_quietest_window_may_run_over_the_week(host_map, events):
    found = {r["group_name"]: tuple(r)[1:] for r in cutover.migration_windows(host_map, events, "MON01", as_of=AS_OF).collect()}
    # Monday 00:00 and Sunday 23:00 are busy, so the first free window begins on Monday at one.
    assert found == {"sqlold1": (4, 1, 1, 0, 2), "sqlold4": (1, 1, 0, 0, 0), "sqlold12": (1, 1, 0, 0, 2)}
    whole_week = cutover.migration_windows(host_map, events, "MON01", as_of=AS_OF, downtime=167).filter("group_name = 'sqlold1'").first()
    assert (whole_week["weekday"], whole_week["start_hour"], whole_week["window_hits"]) == (1, 0, 1)


def test_overview_and_logins_left_behind(spark, host_map, events):
    logins = spark.createDataFrame(
        [("SQLOLD12", "corp\\ann", True, False), ("sqlold12", "old", False, False), ("sqlold4", "corp\\OWN", False, False), ("sqlold4", "sa", False, True)],
        "host string, name string, is_disabled boolean, is_system boolean",
    )
    left = cutover.logins_left_behind(host_map, logins, events, AS_OF).filter("source_fqdn LIKE 'sqlold12%' OR source_fqdn LIKE 'sqlold4%'")
    columns = ["source_fqdn", "login_name", "disabled", "last_access", "hits"]
    assert sorted(map(tuple, left.select(columns).collect())) == [
        ("sqlold12.corp", "CORP\\ann ", True, ts("2024-07-01 10:00:00"), 2),
        ("sqlold4.corp", "CORP\\watch", False, ts("2024-06-01 10:00:00"), 1),
    ]
    users = spark.createDataFrame([("sqlold4", "a", True, None), ("SQLOLD4", "b", False, None)], "host string, name string, enabled boolean, description string")
    shares = spark.createDataFrame([("sqlold4", "data", None, None, [], None), ("sqlold4", "C$", None, None, [], None)], SHARE_CONFIG_SCHEMA)
    found = {r["source_fqdn"]: tuple(r)[2:] for r in cutover.migration_overview(host_map, users, shares, logins, events, "MON01", as_of=AS_OF).collect()}
    assert found["sqlold4.corp"] == (1, 1, 1, 0, 0, None)
    assert found["sqlold12.corp"] == (0, 0, 1, 1, 1, ts("2024-07-01 10:00:00"))
    assert found["sqlold3.other"] == found["sqlold3.corp"] == (0, 0, 0, 0, 1, ts("2025-01-05 23:00:00"))
