"""Migration plans over fleet inventories of accounts, shares and logins.

Inventories cover many hosts, one row per object and host. Every function
returns the plan as rows (statements are text for a person or a deployment
tool to run); nothing is executed on any host. Hosts are matched to their
migration target by short name: the text of ``source_fqdn`` before its first
dot, ignoring case.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSWORD_PLACEHOLDER = "<password>"
SECTIONS = ("domain", "local")
# Characters that may not touch a host name for it to count as a whole name.
NAME_CHARS = r"\p{L}\p{N}\-"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_name(fqdn: Column | str) -> Column:
    """Text before the first dot (the whole value when there is none)."""
    return F.substring_index(_c(fqdn), ".", 1)


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    return F.lower(_c(c)).startswith(prefix.lower())


def user_statement(name: Column | str) -> Column:
    """``net.exe user <name> <password> /add`` with a password placeholder."""
    return F.concat(F.lit("net.exe user "), _c(name), F.lit(f" {PASSWORD_PLACEHOLDER} /add"))


def group_statement(group: Column | str, member: Column | str) -> Column:
    """``net.exe localgroup "<group>" "<member>" /add``."""
    return F.concat(
        F.lit('net.exe localgroup "'), _c(group), F.lit('" "'), _c(member), F.lit('" /add')
    )


def account_plan(local_users: DataFrame) -> DataFrame:
    """Enabled local users with the statement that recreates each one."""
    return local_users.filter(F.col("enabled")).select("host", "name", user_statement("name").alias("statement"))


def membership_sections(member: Column | str, domain_prefix: str) -> Column:
    """The plan sections a group member belongs to (an array; may hold both).

    ``domain``: the member contains a backslash and does not start with
    ``NT``. ``local``: it does not start with the domain prefix. Prefix
    tests ignore case, so ``HOST\\x`` is in both lists.
    """
    m = _c(member)
    domain = m.contains("\\") & ~starts_with_ci(m, "NT")
    local = ~starts_with_ci(m, domain_prefix)
    tagged = F.array(F.when(domain, F.lit("domain")), F.when(local, F.lit("local")))
    return F.filter(tagged, lambda s: s.isNotNull())


def membership_plan(group_members: DataFrame, domain_prefix: str = "CORP") -> DataFrame:
    """Add-to-group statements, one row per member and section.

    Sections are computed per row and exploded, so the two overlapping
    lists come from one scan; repeated input rows stay repeated.
    """
    out = group_members.withColumn("section", F.explode(membership_sections("member_name", domain_prefix)))
    return out.select(
        "host", "section", "group_name", "member_name", group_statement("group_name", "member_name").alias("statement")
    )


def host_targets(host_map: DataFrame) -> DataFrame:
    """``host_map`` keyed by the lower-cased source short name.

    ``target_host`` is the target's short name as stored.
    """
    return host_map.select(
        F.lower(short_name("source_fqdn")).alias("_host_key"),
        short_name("source_fqdn").alias("source_host"),
        short_name("target_fqdn").alias("target_host"),
        "target_fqdn",
        "target_domain",
    )


def with_target(df: DataFrame, host_map: DataFrame, host_col: str = "host") -> DataFrame:
    """Inner join of rows to their host's map entry (unmapped hosts dropped)."""
    keyed = df.withColumn("_host_key", F.lower(F.col(host_col)))
    return keyed.join(host_targets(host_map), "_host_key", "inner").drop("_host_key")


def whole_name_regex(name: Column) -> Column:
    """Regex matching ``name`` literally, ignoring case, as a whole host name."""
    quoted = F.concat(F.lit("\\Q"), F.replace(name, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.concat(F.lit(f"(?iu)(?<![{NAME_CHARS}])"), quoted, F.lit(f"(?![{NAME_CHARS}])"))


def replacement_literal(text: Column) -> Column:
    """``text`` escaped for use as a literal regex replacement."""
    return F.regexp_replace(text, r"([\\$])", r"\\$1")


def retarget(c: Column | str, source: Column, target: Column) -> Column:
    """Replace every whole-name occurrence of ``source`` in ``c`` by ``target``."""
    return F.regexp_replace(_c(c), whole_name_regex(source), replacement_literal(target))


def retarget_names(
    plan: DataFrame,
    host_map: DataFrame,
    columns: Sequence[str] = ("member_name", "statement"),
) -> DataFrame:
    """Rewrite plan rows for their migration target.

    In ``columns``, each occurrence of the source host's short name (ignoring
    case, as a whole name: neighbours are not letters, digits or hyphens, so
    ``sqlold12`` never rewrites ``sqlold120``) becomes the target's short
    name. Rows of unmapped hosts are dropped; ``target_host`` is added after
    ``host``.
    """
    joined = with_target(plan, host_map)
    rewritten = joined.withColumns(
        {c: retarget(c, F.col("host"), F.col("target_host")) for c in columns}
    )
    rest = [c for c in plan.columns if c != "host"]
    return rewritten.select("host", "target_host", *rest)


def account_migration_plan(
    local_users: DataFrame,
    group_members: DataFrame,
    host_map: DataFrame,
    domain_prefix: str = "CORP",
) -> DataFrame:
    """User creation and group membership statements per migrating host."""
    users = account_plan(local_users).select(
        "host",
        F.lit("users").alias("section"),
        F.lit(None).cast("string").alias("group_name"),
        F.col("name").alias("member_name"),
        "statement",
    )
    members = membership_plan(group_members, domain_prefix)
    return retarget_names(users.unionByName(members), host_map)


def admin_share(share_name: Column | str) -> Column:
    """Administrative shares end with ``$`` (``C$``, ``ADMIN$``, ``IPC$``)."""
    return _c(share_name).endswith("$")


def _by_seq(arr: Column) -> Column:
    # Structs compare field by field and seq is the first field.
    return F.sort_array(arr)


def share_configs(shares: DataFrame) -> DataFrame:
    """Manually created shares with their permission lists sorted by ``seq``.

    Administrative shares are dropped; an empty list stays empty and a NULL
    list stays NULL.
    """
    kept = shares.filter(~admin_share("share_name"))
    return kept.select(
        "host",
        "share_name",
        "path",
        "description",
        _by_seq(F.col("share_permissions")).alias("share_permissions"),
        _by_seq(F.col("ntfs")).alias("ntfs"),
    )


def nest_share_configs(shares: DataFrame, share_access: DataFrame, ntfs_access: DataFrame) -> DataFrame:
    """Build share records from flat tables: share permissions by share name,
    file permissions by path (ignoring case), both sorted by ``seq``.

    Lists are gathered per share with ``collect_list``; a share's lists are
    its own access-control entries, which stay small. A path NULL gives a
    NULL file list, a share without entries empty lists.
    """
    sp = share_access.groupBy("host", "share_name").agg(
        F.sort_array(
            F.collect_list(F.struct("seq", "account_name", "access_right", "access_control_type"))
        ).alias("share_permissions")
    )
    nt = ntfs_access.groupBy("host", F.lower("path").alias("_path_key")).agg(
        F.sort_array(
            F.collect_list(
                F.struct("seq", "identity", "rights", "access_control_type", "inheritance_flags", "propagation_flags")
            )
        ).alias("ntfs")
    )
    base = shares.withColumn("_path_key", F.lower("path"))
    out = base.join(sp, ["host", "share_name"], "left").join(nt, ["host", "_path_key"], "left")
    empty_sp = F.array().cast("array<struct<seq:int,account_name:string,access_right:string,access_control_type:string>>")
    empty_nt = F.array().cast(
        "array<struct<seq:int,identity:string,rights:string,access_control_type:string,"
        "inheritance_flags:string,propagation_flags:string>>"
    )
    return out.select(
        "host",
        "share_name",
        "path",
        "description",
        F.coalesce("share_permissions", empty_sp).alias("share_permissions"),
        F.when(F.col("path").isNull(), F.lit(None)).otherwise(F.coalesce("ntfs", empty_nt)).alias("ntfs"),
    )


def remap_drive(path: Column | str, drive_map: Mapping[str, str]) -> Column:
    """Replace a leading drive (either case) by its mapped drive.

    Only the start of the path is looked at; other drives and NULL paths are
    unchanged.
    """
    p = _c(path)
    out = p
    for src, dst in reversed(list(drive_map.items())):
        n = len(src)
        hit = F.lower(F.substring(p, 1, n)) == F.lit(src.lower())
        out = F.when(hit, F.concat(F.lit(dst), F.substring(p, n + 1, 1 << 30))).otherwise(out)
    return out


def share_grants(configs: DataFrame, drive_map: Mapping[str, str] | None = None) -> DataFrame:
    """Share-level grants for the target: one row per share permission.

    The Allow/Deny type is carried through, so a Deny is never turned into a
    grant. A share with no permissions gives one row of NULLs.
    """
    drive_map = {"E:": "F:"} if drive_map is None else drive_map
    kept = configs.filter(~admin_share("share_name"))
    out = kept.select(
        "host",
        "share_name",
        remap_drive("path", drive_map).alias("target_path"),
        "description",
        F.explode_outer("share_permissions").alias("_p"),
    )
    return out.select(
        "host",
        "share_name",
        "target_path",
        "description",
        F.col("_p.seq").alias("seq"),
        F.col("_p.account_name").alias("account_name"),
        F.col("_p.access_right").alias("access_right"),
        F.col("_p.access_control_type").alias("access_control_type"),
    )


def effective_acl(configs: DataFrame, drive_map: Mapping[str, str] | None = None) -> DataFrame:
    """File permissions that end up on each target folder.

    Rules apply in ``seq`` order and a later rule replaces an earlier one of
    the same identity (ignoring case) and Allow/Deny type, so the entry with
    the greatest ``seq`` wins; an Allow and a Deny for one identity both
    stay. Entries of all shares of one host and target path (ignoring case)
    are combined. ``max_by`` aggregates partially, so a folder with many
    entries never gathers them in one place.
    """
    drive_map = {"E:": "F:"} if drive_map is None else drive_map
    kept = configs.filter(~admin_share("share_name") & F.col("path").isNotNull())
    entries = kept.select(
        "host",
        remap_drive("path", drive_map).alias("target_path"),
        F.explode("ntfs").alias("_e"),
    )
    out = entries.groupBy(
        "host",
        F.lower("target_path").alias("_path_key"),
        F.lower(F.col("_e.identity")).alias("_identity_key"),
        F.col("_e.access_control_type").alias("access_control_type"),
    ).agg(
        F.min("target_path").alias("target_path"),
        F.max_by(F.col("_e"), F.col("_e.seq")).alias("_w"),
    )
    return out.select(
        "host",
        "target_path",
        F.col("_w.identity").alias("identity"),
        "access_control_type",
        F.col("_w.rights").alias("rights"),
        F.col("_w.inheritance_flags").alias("inheritance_flags"),
        F.col("_w.propagation_flags").alias("propagation_flags"),
    )


def effective_entries(ntfs: Column | str) -> Column:
    """Winning file permissions of one share's list, without ``seq``.

    Per identity (ignoring case) and type, the entry with the greatest
    ``seq``. The list is sorted by identity key, type and ``seq``, and each
    entry is compared with the next one, so a list of n entries takes
    O(n log n) steps. The
    result is ordered by lower-cased identity then type; NULL gives an empty
    list.
    """
    keyed = F.transform(
        F.coalesce(_c(ntfs), F.array()),
        lambda e: F.struct(
            F.lower(e["identity"]).alias("k"),
            e["access_control_type"].alias("t"),
            e["seq"].isNull().alias("no_seq"),
            (-e["seq"]).alias("neg_seq"),
            e["identity"].alias("identity"),
            e["rights"].alias("rights"),
            e["inheritance_flags"].alias("inheritance_flags"),
            e["propagation_flags"].alias("propagation_flags"),
        ),
    )
    last_wins = F.sort_array(keyed, asc=False)
    following = F.slice(last_wins, 2, F.size(last_wins))
    winners = F.zip_with(
        last_wins,
        following,
        lambda e, after: F.when(
            after.isNull() | ~(e["k"].eqNullSafe(after["k"]) & e["t"].eqNullSafe(after["t"])), e
        ),
    )
    firsts = F.reverse(F.filter(winners, lambda e: e.isNotNull()))
    return F.transform(
        firsts,
        lambda e: F.struct(
            e["identity"].alias("identity"),
            e["t"].alias("access_control_type"),
            e["rights"].alias("rights"),
            e["inheritance_flags"].alias("inheritance_flags"),
            e["propagation_flags"].alias("propagation_flags"),
        ),
    )


def share_migration_plan(
    configs: DataFrame,
    host_map: DataFrame,
    drive_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per share of a migrating host: target path, grants and effective ACL."""
    drive_map = {"E:": "F:"} if drive_map is None else drive_map
    kept = with_target(configs.filter(~admin_share("share_name")), host_map)
    return kept.select(
        "host",
        "target_host",
        "share_name",
        remap_drive("path", drive_map).alias("target_path"),
        "description",
        _by_seq(F.col("share_permissions")).alias("share_permissions"),
        effective_entries("ntfs").alias("effective_ntfs"),
    )


def migratable_logins(logins: DataFrame) -> DataFrame:
    """Enabled, non-system logins not starting with ``NT `` (N, T, space)."""
    keep = ~F.col("is_disabled") & ~F.col("is_system") & ~starts_with_ci("name", "NT ")
    return logins.filter(keep).select("host", "name")


def promoted(name: Column | str, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements in order."""
    out = _c(name)
    for old, new in replacements:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


DEFAULT_REPLACEMENTS = (("CORPTEST\\", "CORP\\"), (".UAT", "2"))


def promote_accounts(
    accounts: DataFrame,
    host_map: DataFrame,
    domain_suffix: str = "corp.example",
    replacements: Iterable[tuple[str, str]] = DEFAULT_REPLACEMENTS,
) -> DataFrame:
    """Test-domain service accounts renamed for hosts moving to production.

    Where the target domain ends with ``domain_suffix`` (ignoring case) the
    replacements apply in order; elsewhere the name is kept.
    """
    joined = with_target(accounts, host_map)
    prod = F.lower(F.col("target_domain")).endswith(domain_suffix.lower())
    name = F.when(prod, promoted("name", list(replacements))).otherwise(F.col("name"))
    return joined.select("host", "name", "target_fqdn", "target_domain", name.alias("promoted_name"))


def login_migration_plan(
    logins: DataFrame,
    host_map: DataFrame,
    domain_suffix: str = "corp.example",
    replacements: Iterable[tuple[str, str]] = DEFAULT_REPLACEMENTS,
) -> DataFrame:
    """Logins to copy to each target instance, renamed for production."""
    out = promote_accounts(migratable_logins(logins), host_map, domain_suffix, replacements)
    return out.select("host", "name", "target_fqdn", F.col("promoted_name").alias("target_name"))


def unmapped_hosts(
    host_map: DataFrame,
    local_users: DataFrame,
    group_members: DataFrame,
    shares: DataFrame,
    logins: DataFrame,
) -> DataFrame:
    """Inventoried hosts with no migration target, with their row counts.

    Hosts compare ignoring case and show their smallest spelling. All four
    inventories are tagged, unioned and counted in one aggregate.
    """
    tables = {"in_users": local_users, "in_groups": group_members, "in_shares": shares, "in_logins": logins}
    tagged = None
    for tag, df in tables.items():
        part = df.select(F.col("host"), *[F.lit(1 if t == tag else 0).alias(t) for t in tables])
        tagged = part if tagged is None else tagged.unionByName(part)
    # Exact spellings first (hash aggregation), then spellings folded by case.
    exact = tagged.groupBy("host").agg(*[F.sum(t).alias(t) for t in tables])
    counts = exact.groupBy(F.lower("host").alias("_host_key")).agg(
        F.min("host").alias("host"), *[F.sum(t).cast("bigint").alias(t) for t in tables]
    )
    mapped = host_map.select(F.lower(short_name("source_fqdn")).alias("_host_key")).distinct()
    return counts.join(mapped, "_host_key", "left_anti").select("host", *tables)
