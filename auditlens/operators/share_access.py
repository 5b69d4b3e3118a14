"""Who can really open each shared folder, with groups within groups and denials applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import norm_key
from auditlens.operators.inventory import admin_share
from auditlens.session import checkpoint_root

EVERYONE = "everyone"
READING_RIGHTS = ("FullControl", "Modify", "ReadAndExecute", "Read")
_LISTS = ("share", "file")


def account_key(name: Column, host: Column) -> Column:
    """A name as hosts compare it: lower case, without ``BUILTIN\\`` or the host's own name before it."""
    name = F.lower(name)
    own = F.concat(norm_key(host), F.lit("\\"))
    return (
        F.when(name.startswith("builtin\\"), F.substring(name, len("builtin\\") + 1, 1 << 30))
        .when(name.startswith(own), F.substr(name, F.char_length(own) + 1))
        .otherwise(name)
    )


def reading_entries(shares: DataFrame) -> DataFrame:
    """``host, share_name, path, list, denies, name`` for every permission that concerns reading.

    ``list`` is ``share`` or ``file``. File permissions count if they hold a
    right to read and are not only passed on to files below. Entries without a
    name or a type are left out, and so are administrative shares.
    """
    on_share = F.transform(
        "share_permissions", lambda e: F.struct(F.lit("share").alias("list"), e["access_control_type"].alias("type"), e["account_name"].alias("name"))
    )
    reads = lambda e: F.arrays_overlap(F.split(F.coalesce(e["rights"], F.lit("")), r"\s*,\s*"), F.array(*map(F.lit, READING_RIGHTS))) & ~F.contains(
        F.coalesce(e["propagation_flags"], F.lit("")), F.lit("InheritOnly")
    )
    on_files = F.transform(
        F.filter("ntfs", reads), lambda e: F.struct(F.lit("file").alias("list"), e["access_control_type"].alias("type"), e["identity"].alias("name"))
    )
    entries = F.explode(F.concat(F.coalesce(on_share, F.array()), F.coalesce(on_files, F.array())))
    rows = shares.filter(~admin_share("share_name")).select("host", "share_name", "path", entries.alias("e"))
    return rows.filter("e.name IS NOT NULL AND e.type IS NOT NULL").select(
        "host", "share_name", "path", "e.list", (F.lower("e.type") == "deny").alias("denies"), account_key(F.col("e.name"), F.col("host")).alias("name")
    )


def all_members(given: DataFrame, members: DataFrame) -> DataFrame:
    """``host, given, name``: each given name with itself and all its direct and indirect members.

    ``given`` has ``host, name`` and ``members`` ``host, group, member``. Each
    pass follows the names found in the one before, so it ends after the deepest
    nesting, and groups that contain each other end it too.
    """
    checkpoint_root(given.sparkSession)
    found = given.select("host", F.col("name").alias("given"), "name").distinct().checkpoint()
    newest = found
    steps = members.select("host", F.col("group").alias("name"), "member").distinct()
    while True:
        below = newest.join(steps, ["host", "name"]).select("host", "given", F.col("member").alias("name")).distinct()
        newest = below.join(found, ["host", "given", "name"], "left_anti").checkpoint()
        if newest.isEmpty():
            return found
        found = found.unionByName(newest)


def share_access(shares: DataFrame, group_members: DataFrame) -> DataFrame:
    """``host, share_name, path, account`` for every account that can read a shared folder.

    An account needs an Allow among the share's permissions and one among the
    folder's, and no Deny in either. A permission covers the name it gives, all
    members if that is a group on the host, groups within groups included, and
    all accounts named for the share if Everyone is among these. Groups
    themselves are not listed.
    """
    entries = reading_entries(shares).withColumn("_host", norm_key("host"))
    members = group_members.select(
        norm_key("host").alias("host"),
        account_key(F.col("group_name"), F.col("host")).alias("group"),
        account_key(F.col("member_name"), F.col("host")).alias("member"),
    )
    reached = all_members(entries.select(F.col("_host").alias("host"), "name"), members)
    groups = members.select("host", F.col("group").alias("name")).distinct()
    accounts = reached.join(groups, ["host", "name"], "left_anti").select(
        F.col("host").alias("_host"), F.col("given").alias("name"), F.col("name").alias("account")
    )
    flags = {
        f"{verb}_{kind}": (F.col("list") == kind) & (F.col("denies") == (verb == "deny")) for kind in _LISTS for verb in ("allow", "deny")
    }
    share = ["host", "share_name", "path"]
    covered = entries.join(accounts, ["_host", "name"]).groupBy(*share, "account").agg(
        *[F.bool_or(test).alias(flag) for flag, test in flags.items()]
    )
    # What covers Everyone covers each account of the share.
    everyone = covered.filter(F.col("account") == EVERYONE).select(
        *[F.col(c).alias(f"_{c}") for c in share], *[F.col(f).alias(f"all_{f}") for f in flags]
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in share]
    has = {f: F.col(f) | F.coalesce(f"all_{f}", F.lit(False)) for f in flags}
    opens = has["allow_share"] & has["allow_file"] & ~has["deny_share"] & ~has["deny_file"]
    return covered.join(everyone, same, "left").filter(opens).select(*share, "account")
