"""Entitlements against DuckDB and the access matrix of hand-made grants."""

from __future__ import annotations

import datetime as dt

import pytest

from sentimacro.operators import access as acc


D = dt.date(2024, 1, 1)
US, EU = 1, 3
CO_A = 1


def _world(spark, grants, active=True):
    users = spark.createDataFrame([(7, active)], "user_id long, is_active boolean")
    g = spark.createDataFrame([(i + 1, 7, r, c, reg, D) for i, (r, c, reg) in enumerate(grants)],
                              "access_id long, user_id long, role_id long, company_id long, "
                              "region_id long, created_at date")
    regions = spark.createDataFrame([(US, "US", "United States", "country"),
                                     (2, "IT", "Italy", "country"),
                                     (EU, "EU", "Europe", "continent")],
                                    "region_id long, region_code string, region_name string, "
                                    "region_type string")
    assets = spark.createDataFrame(
        [(10, "bond", "fixed income", US, CO_A, None, "USD", D, None),
         (11, "fund", "equity", EU, 2, None, "EUR", D, None),
         (12, "loose", "cash", None, CO_A, None, "USD", D, None),
         (13, "far", "cash", 97, None, None, None, D, None)],
        "asset_id long, asset_name string, asset_class string, region_id long, company_id long, "
        "market_value decimal(18,2), currency_code string, as_of_date date, notes string")
    companies = spark.createDataFrame([(1, "Alpha", D), (2, "Beta", D)],
                                      "company_id long, company_name string, created_at date")
    return users, g, regions, assets, companies


CASES = [
    ([(1, None, None)], "all", {10, 11, 12, 13}),
    ([(1, CO_A, None)], "all", {10, 11, 12, 13}),
    ([(1, None, US)], {US}, {10}),
    ([(1, None, US), (2, None, EU)], {US, EU}, {10}),
    ([(1, None, US), (3, CO_A, None)], {US}, {10}),
    ([(1, None, None), (1, None, US)], "all", {10, 11, 12, 13}),
    ([(3, CO_A, None)], "all", {10, 12}),
    ([(3, CO_A, EU)], {EU}, {10, 12}),
    ([(3, None, None)], "all", set()),
    ([(2, None, None)], "all", set()),
    ([], "all", set()),
]


@pytest.mark.parametrize("grants,regions_seen,assets_seen", CASES)
def test_access_matrix(spark, grants, regions_seen, assets_seen):
    users, g, regions, assets, companies = _world(spark, grants)
    scope = acc.region_scope(users, g)
    seen = {r.region_id for r in acc.visible_regions(scope, regions).collect()}
    assert seen == ({US, 2, EU} if regions_seen == "all" else regions_seen)
    got = {r.asset_id for r in acc.accessible_assets(users, g, assets, regions, companies).collect()}
    assert got == assets_seen


def test_inactive_user_sees_nothing(spark):
    users, g, regions, assets, companies = _world(spark, [(1, None, None)], active=False)
    assert acc.visible_regions(acc.region_scope(users, g), regions).count() == 0
    assert acc.accessible_assets(users, g, assets, regions, companies).count() == 0


def test_ungranted_none_sees_nothing(spark):
    users, g, regions, _, _ = _world(spark, [(2, None, None)])
    scope = acc.region_scope(users, g, ungranted="none").first()
    assert (scope.unrestricted, list(scope.region_ids)) == (False, [])
    assert acc.visible_regions(acc.region_scope(users, g, "none"), regions).count() == 0


def test_summary_of_user_without_grants(spark):
    users = spark.createDataFrame([(1, "a", "a@example.test", None, None, True)],
                                  "user_id long, username string, email string, first_name string, "
                                  "last_name string, is_active boolean")
    _, g, regions, _, companies = _world(spark, [])
    row = acc.user_access_summary(users, g, companies, regions).first()
    assert (row.total_grants, row.assigned_roles, row.accessible_companies,
            row.accessible_regions) == (0, None, None, None)


def test_login_ignores_case_and_trailing_spaces(spark):
    # Made-up accounts for the test; "h" and "s" stand in for a hash and salt.
    users = spark.createDataFrame(
        [(1, "Alice", "h", "s", "a@example.test", True, D), (2, "bob", "h", "s", "b@example.test",
                                                             False, D)],
        "user_id long, username string, password_hash string, salt string, email string, "
        "is_active boolean, updated_at date")
    got = acc.login_view(users, ["alice  ", "BOB"]).collect()
    assert [r.user_id for r in got] == [1]
