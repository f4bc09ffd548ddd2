"""Row-level entitlements evaluated for all users at once.

Grants are rows (user, role, company?, region?).  Scopes stay compact (one
row per user, or per user and granted key) and are expanded only at the last
join.  Roles: 1 admin, 2 general, 3 company.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimacro.functions.values import null_if_empty_list
from sentimacro.operators.pairs import all_pairs, default_buckets, keyed_pairs, member_lists
from sentimacro.sources.tables import ROLES

ADMIN, GENERAL, COMPANY = 1, 2, 3

# Assets that one task pairs with their users, and the fewest possible pairs worth a task.
ASSETS_PER_TASK, PAIRS_PER_TASK = 200, 1_000_000


def role_name(role_id="role_id"):
    """Role name from the fixed role catalog; null for an unknown id."""
    expr = None
    for rid, name in ROLES:
        cond = F.col(role_id) == F.lit(rid)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def known_role_grants(grants: DataFrame) -> DataFrame:
    return grants.where(F.col("role_id").isin([rid for rid, _ in ROLES]))


def active_users(users: DataFrame, user_ids=None) -> DataFrame:
    active = users.where(F.col("is_active")).select("user_id")
    if user_ids is not None:
        active = active.where(F.col("user_id").isin(list(user_ids)))
    return active


def grants_for(grants: DataFrame, users: DataFrame, usernames=None, user_ids=None) -> DataFrame:
    """Grants of the chosen active users (all active users when none are chosen).

    Usernames match ignoring case and trailing spaces.
    """
    chosen = users.where(F.col("is_active"))
    if usernames is not None:
        chosen = chosen.where(F.lower(F.rtrim("username")).isin(
            [u.rstrip(" ").lower() for u in usernames]))
    if user_ids is not None:
        chosen = chosen.where(F.col("user_id").isin([int(u) for u in user_ids]))
    return grants.join(chosen.select("user_id"), "user_id", "left_semi")


def session_grants(grants: DataFrame, users: DataFrame, companies: DataFrame, regions: DataFrame,
                   usernames=None) -> DataFrame:
    """The grants of chosen active users with role, company and region names."""
    named = user_permissions(grants_for(grants, users, usernames), users, companies, regions)
    return named.select("access_id", "user_id", "username", "email", "role_name", "company_id",
                        "company_name", "region_id", "region_name")


def user_permissions(grants: DataFrame, users: DataFrame, companies: DataFrame,
                     regions: DataFrame) -> DataFrame:
    """One row per grant of a known user and role, with role, company and region names."""
    u = users.select("user_id", "username", "email", "first_name", "last_name", "is_active")
    c = companies.select("company_id", "company_name")
    r = F.broadcast(regions.select("region_id", "region_name", "region_code", "region_type"))
    g = known_role_grants(grants).select(
        "access_id", "user_id", "role_id", "company_id", "region_id",
        F.col("created_at").alias("access_created_at"))
    return (g.join(u, "user_id").join(c, "company_id", "left").join(r, "region_id", "left")
            .select("user_id", "username", "email", "first_name", "last_name", "is_active",
                    "role_id", role_name().alias("role_name"), "company_id", "company_name",
                    "region_id", "region_name", "region_code", "region_type", "access_id",
                    "access_created_at"))


def user_access_summary(users: DataFrame, grants: DataFrame, companies: DataFrame,
                        regions: DataFrame) -> DataFrame:
    """One row per user: sorted distinct roles, companies and regions, and grant count.

    All four come from one aggregate over the grants, so grants are read once.
    """
    c = companies.select("company_id", "company_name")
    r = F.broadcast(regions.select("region_id", "region_name"))
    g = (known_role_grants(grants).select("user_id", "role_id", "company_id", "region_id")
         .join(c, "company_id", "left").join(r, "region_id", "left"))
    per_user = g.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_grants"),
        F.collect_set(role_name()).alias("_roles"),
        F.collect_set("company_name").alias("_companies"),
        F.collect_set("region_name").alias("_regions"))
    u = users.select("user_id", "username", "email", "first_name", "last_name", "is_active")
    return (u.join(per_user, "user_id", "left")
            .select("user_id", "username", "email", "first_name", "last_name", "is_active",
                    null_if_empty_list("_roles").alias("assigned_roles"),
                    F.coalesce("total_grants", F.lit(0)).alias("total_grants"),
                    null_if_empty_list("_companies").alias("accessible_companies"),
                    null_if_empty_list("_regions").alias("accessible_regions")))


def grant_counts(grants: DataFrame) -> DataFrame:
    return grants.groupBy("user_id").agg(F.count(F.lit(1)).alias("grant_count"))


def region_scope(users: DataFrame, grants: DataFrame, ungranted: str = "all") -> DataFrame:
    """Per active user: unrestricted, or the sorted distinct granted region ids.

    An admin grant without a region is unrestricted.  A user whose grants name
    no region at all is unrestricted too when ``ungranted='all'``; with
    ``'none'`` that user sees nothing.
    """
    if ungranted not in ("all", "none"):
        raise ValueError("ungranted must be 'all' or 'none'")
    per_user = grants.groupBy("user_id").agg(
        F.bool_or((F.col("role_id") == ADMIN) & F.col("region_id").isNull()).alias("_admin_all"),
        F.array_sort(F.collect_set("region_id")).alias("_ids"))
    scope = active_users(users).join(per_user, "user_id", "left")
    ids = F.coalesce(F.col("_ids"), F.array().cast("array<bigint>"))
    admin_all = F.coalesce(F.col("_admin_all"), F.lit(False))
    unrestricted = admin_all | (F.size(ids) == 0) if ungranted == "all" else admin_all
    return scope.select("user_id", unrestricted.alias("unrestricted"),
                        F.when(~unrestricted, ids).alias("region_ids"))


def visible_regions(scope: DataFrame, regions: DataFrame) -> DataFrame:
    """User and region pairs from a region scope.

    Restricted users expand their own id list; unrestricted users pair with
    every region of the catalog through ``all_pairs``.
    """
    r = regions.select("region_id", "region_code", "region_name")
    listed = (scope.where(~F.col("unrestricted"))
              .select("user_id", F.explode("region_ids").alias("region_id"))
              .join(F.broadcast(r), "region_id"))
    everything = all_pairs(scope.where(F.col("unrestricted")).select("user_id"), "user_id", r,
                           default_buckets(scope))
    cols = ["user_id", "region_id", "region_code", "region_name"]
    return listed.select(*cols).unionByName(everything.select(*cols))


def accessible_assets(users: DataFrame, grants: DataFrame, assets: DataFrame,
                      regions: DataFrame, companies: DataFrame, user_ids=None) -> DataFrame:
    """Assets per active user: global admin, else regional admin, else company grants."""
    active = active_users(users, user_ids)
    g = grants.join(active, "user_id", "left_semi")
    modes = g.groupBy("user_id").agg(
        F.bool_or((F.col("role_id") == ADMIN) & F.col("region_id").isNull()).alias("admin_all"),
        F.bool_or(F.col("role_id") == ADMIN).alias("admin_any"))
    global_admins = modes.where("admin_all").select("user_id")
    regional = modes.where(~F.col("admin_all") & F.col("admin_any")).select("user_id")
    others = modes.where(~F.col("admin_any")).select("user_id")

    region_grants = (g.where((F.col("role_id") == ADMIN) & F.col("region_id").isNotNull())
                     .join(regional, "user_id", "left_semi")
                     .select("user_id", "region_id").distinct())
    company_grants = (g.where((F.col("role_id") == COMPANY) & F.col("company_id").isNotNull())
                      .join(others, "user_id", "left_semi")
                      .select("user_id", "company_id").distinct())

    a = assets.select("asset_id", "asset_name", "asset_class", "region_id", "company_id",
                      "market_value", "currency_code", "as_of_date", "notes")
    # Names join each asset once, before it is repeated per user.
    a = (a.join(F.broadcast(regions.select("region_id", "region_name")), "region_id", "left")
         .join(companies.select("company_id", "company_name"), "company_id", "left"))
    # The number of tasks follows the assets, or the possible pairs if these are few.
    n_users, n_assets = active.count(), assets.count()
    tasks = max(1, math.ceil(min(n_assets / ASSETS_PER_TASK, n_users * n_assets / PAIRS_PER_TASK)))
    # Global admins see the same assets, so they stay in lists until the assets have joined them.
    admins = member_lists(global_admins.withColumn("_all", F.lit(True)), "user_id", "_all", n_users, 1,
                          members_per_list=2000)
    seen_all = (all_pairs(a, "asset_id", admins, tasks, tasks)
                .select(F.inline("members"), *a.columns))
    seen_region = keyed_pairs(a, "asset_id", region_grants, "region_id", small_key_domain=True, tasks=tasks)
    seen_company = keyed_pairs(a, "asset_id", company_grants, "company_id", tasks=tasks)
    cols = ["user_id"] + a.columns
    visible = (seen_all.select(*cols).unionByName(seen_region.select(*cols))
               .unionByName(seen_company.select(*cols)))
    return visible.select("user_id", "asset_id", "asset_name", "asset_class", "region_name",
                          "company_name", "market_value", "currency_code", "as_of_date", "notes")


def remove_users(users: DataFrame, grants: DataFrame, removed: DataFrame):
    """Users and grants without the removed user ids (a DataFrame with ``user_id``)."""
    ids = removed.select("user_id").distinct()
    return (users.join(ids, "user_id", "left_anti").select(*users.columns),
            grants.join(ids, "user_id", "left_anti").select(*grants.columns))


def login_view(users: DataFrame, usernames=None) -> DataFrame:
    """Active users' credentials; optional usernames match ignoring case and trailing spaces."""
    out = users.where(F.col("is_active"))
    if usernames is not None:
        wanted = [u.rstrip(" ").lower() for u in usernames]
        out = out.where(F.lower(F.rtrim(F.col("username"))).isin(wanted))
    return out.select("user_id", "username", "password_hash", "salt", "email", "is_active",
                      "updated_at")
