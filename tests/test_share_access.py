from auditlens.operators.share_access import share_access
from auditlens.schemas import SHARE_CONFIG_SCHEMA


def permission(name, kind="Allow"):
    return (1, name, "Read", kind)


def rule(name, kind="Allow", rights="ReadAndExecute, Synchronize", propagation="None"):
    return (1, name, rights, kind, "None", propagation)


def test_nested_and_circular_groups_and_denials(spark):
    shares = [
        ("OLD1", "data", "E:\\data", None, [permission("BUILTIN\\Staff")], [rule("old1\\staff"), rule("CORP\\eve", "Deny")]),
        ("old1", "open", "E:\\open", None, [permission("Everyone")], [rule("Ring A"), rule("CORP\\ann", rights="Write")]),
        ("old1", "later", "E:\\later", None, [permission("Everyone")], [rule("CORP\\bob", propagation="InheritOnly")]),
        ("old1", "shut", "E:\\shut", None, [permission("Everyone", "Deny"), permission("CORP\\bob")], [rule("CORP\\bob")]),
        ("old1", "C$", "C:\\", None, [permission("Everyone")], [rule("Everyone")]),
        ("old2", "data", "E:\\data", None, [permission("Staff"), permission(None)], [rule("Everyone")]),
        ("old2", "IPC", None, None, [permission("Everyone")], None),
    ]
    members = [
        ("old1", "Staff", "CORP\\ann"), ("old1", "Staff", "OLD1\\Inner"), ("old1", "Inner", "CORP\\bob"), ("OLD1", "inner", "CORP\\Eve"),
        ("old1", "Ring A", "Ring B"), ("old1", "Ring B", "Ring A"), ("old1", "Ring B", "CORP\\zoe"), ("old1", "Ring B", "CORP\\zoe"),
    ]
    found = share_access(
        spark.createDataFrame(shares, SHARE_CONFIG_SCHEMA),
        spark.createDataFrame(members, "host string, group_name string, member_name string"),
    )
    assert sorted(tuple(r)[::3] + (r["share_name"],) for r in found.collect()) == sorted([
        ("OLD1", "corp\\ann", "data"), ("OLD1", "corp\\bob", "data"),
        ("old1", "corp\\zoe", "open"),
        ("old2", "staff", "data"),
    ])
