"""Migration-plan rules on small inventories (all names are made up)."""

from auditlens.operators import inventory as inv
from auditlens.plans.fleet_jobs import save_share_snapshot
from auditlens.schemas import SHARE_CONFIG_SCHEMA

HOST_MAP = "source_fqdn string, target_fqdn string, target_domain string"


def test_membership_sections_overlap(spark):
    members = spark.createDataFrame(
        [("old1", "Admins", m) for m in ["CORP\\a", "NT SERVICE\\b", "OLD1\\c", "d", "corptest\\e", "NTX\\f"]],
        "host string, group_name string, member_name string",
    )
    out = inv.membership_plan(members, "CORP").collect()
    domain = sorted(r["member_name"] for r in out if r["section"] == "domain")
    local = sorted(r["member_name"] for r in out if r["section"] == "local")
    assert domain == ["CORP\\a", "OLD1\\c", "corptest\\e"]
    assert local == ["NT SERVICE\\b", "NTX\\f", "OLD1\\c", "d"]
    stmt = {r["member_name"]: r["statement"] for r in out}
    assert stmt["d"] == 'net.exe localgroup "Admins" "d" /add'


def test_retarget_replaces_whole_host_names_only(spark):
    plan = spark.createDataFrame(
        [
            ("old1", "local", "G", "OLD1\\c", 'net.exe localgroup "G" "OLD1\\c" /add'),
            ("old1", "local", "G", "old10\\x", 'net.exe localgroup "G" "old10\\x" /add'),
            ("old2", "local", "G", "old2\\y", "x"),
        ],
        "host string, section string, group_name string, member_name string, statement string",
    )
    host_map = spark.createDataFrame([("OLD1.corp.example", "new1.corp.example", "corp.example")], HOST_MAP)
    out = {r["member_name"]: r for r in inv.retarget_names(plan, host_map).collect()}
    assert set(out) == {"new1\\c", "old10\\x"}
    assert out["new1\\c"]["statement"] == 'net.exe localgroup "G" "new1\\c" /add'
    assert out["new1\\c"]["target_host"] == "new1"


def share_row(host, name, path, perms, ntfs):
    return (host, name, path, None, perms, ntfs)


def test_shares_snapshot_grants_and_acl(spark, work_dir):
    ntfs = [
        (3, "corp\\u", "FullControl", "Allow", "CI", "None"),
        (1, "CORP\\u", "Read", "Allow", "CI", "None"),
        (2, "CORP\\u", "Modify", "Deny", "CI", "None"),
    ]
    configs = spark.createDataFrame(
        [
            share_row("old1", "C$", "C:\\", [(0, "Everyone", "Full", "Allow")], []),
            share_row("old1", "data", "e:\\data", [], []),
            share_row("old1", "apps", "E:\\apps", [(2, "CORP\\g", "Read", "Deny"), (1, "CORP\\h", "Full", "Allow")], ntfs),
            share_row("old1", "IPC", None, [], None),
        ],
        SHARE_CONFIG_SCHEMA,
    )
    snap = save_share_snapshot(spark, inv.share_configs(configs), f"{work_dir}/snapshot")
    rows = {r["share_name"]: r for r in snap.collect()}
    assert set(rows) == {"data", "apps", "IPC"}
    assert [p["seq"] for p in rows["apps"]["share_permissions"]] == [1, 2]
    assert rows["data"]["ntfs"] == [] and rows["IPC"]["ntfs"] is None

    grants = {(r["share_name"], r["seq"]): r for r in inv.share_grants(configs).collect()}
    assert grants[("data", None)]["target_path"] == "F:\\data"
    assert grants[("apps", 2)]["access_control_type"] == "Deny"

    acl = {(r["identity"].lower(), r["access_control_type"]): r["rights"] for r in inv.effective_acl(configs).collect()}
    assert acl == {("corp\\u", "Allow"): "FullControl", ("corp\\u", "Deny"): "Modify"}

    host_map = spark.createDataFrame([("old1.corp.example", "new1.corp.example", "corp.example")], HOST_MAP)
    plan = {r["share_name"]: r for r in inv.share_migration_plan(snap, host_map).collect()}
    eff = plan["apps"]["effective_ntfs"]
    assert [(e["access_control_type"], e["rights"]) for e in eff] == [("Allow", "FullControl"), ("Deny", "Modify")]
    assert plan["data"]["effective_ntfs"] == [] and plan["IPC"]["effective_ntfs"] == []


def test_snapshot_round_trips_in_json_too(spark, work_dir):
    configs = spark.createDataFrame(
        [
            share_row("old1", "apps", "E:\\apps", [(2, "g", "Read", "Deny"), (1, "a", "Full", "Allow")], [(1, "i", "Read", "Allow", "CI", "None")]),
            share_row("old1", "none", "E:\\none", [], []),
            share_row("old1", "ipc", None, [], None),
        ],
        SHARE_CONFIG_SCHEMA,
    )
    back = save_share_snapshot(spark, configs, f"{work_dir}/json", format="json")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, configs.collect()))


def test_nest_share_configs_round_trip(spark):
    configs = spark.createDataFrame(
        [
            share_row("old1", "apps", "E:\\apps", [(1, "a", "Full", "Allow")], [(1, "i", "Read", "Allow", "CI", "None")]),
            share_row("old1", "none", "E:\\none", [], []),
            share_row("old1", "ipc", None, [], None),
        ],
        SHARE_CONFIG_SCHEMA,
    )
    flat_sp = configs.selectExpr("host", "share_name", "inline(share_permissions)")
    flat_nt = configs.selectExpr("host", "path", "inline(ntfs)")
    shares = configs.select("host", "share_name", "path", "description")
    again = inv.nest_share_configs(shares, flat_sp, flat_nt)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, configs.collect()))


def test_logins_and_promotion(spark):
    logins = spark.createDataFrame(
        [
            ("old1", "NT SERVICE\\x", False, False),
            ("old1", "NTX\\y", False, False),
            ("old1", "sa", True, False),
            ("old1", "##cert##", False, True),
            ("old1", "CORPTEST\\svc_app.UAT", False, False),
            ("old1", "corptest\\z", False, False),
            ("old2", "CORPTEST\\svc.UAT", False, False),
        ],
        "host string, name string, is_disabled boolean, is_system boolean",
    )
    assert sorted(r["name"] for r in inv.migratable_logins(logins).collect()) == [
        "CORPTEST\\svc.UAT",
        "CORPTEST\\svc_app.UAT",
        "NTX\\y",
        "corptest\\z",
    ]
    host_map = spark.createDataFrame(
        [("OLD1.corp.example", "new1.CORP.EXAMPLE", "CORP.example"), ("old2.corp.example", "n2.test.example", "test.example")],
        HOST_MAP,
    )
    out = {r["name"]: r["target_name"] for r in inv.login_migration_plan(logins, host_map).collect()}
    assert out["CORPTEST\\svc_app.UAT"] == "CORP\\svc_app2"
    assert out["corptest\\z"] == "corptest\\z"
    assert out["CORPTEST\\svc.UAT"] == "CORPTEST\\svc.UAT"


def test_unmapped_hosts_counts_every_inventory(spark):
    users = spark.createDataFrame([("OLD9", "u", True), ("old9", "v", True), ("old1", "w", True)], "host string, name string, enabled boolean")
    groups = spark.createDataFrame([("old9", "G", "m")], "host string, group_name string, member_name string")
    shares = spark.createDataFrame([], SHARE_CONFIG_SCHEMA)
    logins = spark.createDataFrame([("old8", "x", False, False)], "host string, name string, is_disabled boolean, is_system boolean")
    host_map = spark.createDataFrame([("old1.corp.example", "new1.corp.example", "corp.example")], HOST_MAP)
    out = sorted(tuple(r) for r in inv.unmapped_hosts(host_map, users, groups, shares, logins).collect())
    assert out == [("OLD9", 2, 1, 0, 0), ("old8", 0, 0, 0, 1)]
