"""Seeded tables, natural-key linking, insert-if-absent, pairings, filters, grants, progress."""

from __future__ import annotations

import datetime as dt

from sentimacro.operators import access as acc
from sentimacro.operators import scoring as sc
from sentimacro.operators.dims import link_by_name
from sentimacro.operators.ingest import drop_incomplete, new_assets
from sentimacro.operators.retrieval import in_regions
from sentimacro.sources import seeds

D = dt.date(2024, 1, 1)
NOW = dt.datetime(2024, 1, 2, 3, 4, 5)


def test_role_catalog_with_defaults(spark):
    roles = seeds.role_table(spark, NOW).orderBy("role_id").collect()
    assert [(r.role_id, r.role_name) for r in roles] == [(1, "admin"), (2, "general"), (3, "company")]
    assert all(r.created_at == NOW.date() for r in roles)


def test_seeded_users_get_defaults(spark):
    # Made-up account rows for the test; the hash and salt are placeholders.
    users = seeds.seed_table(spark, "users", [(1, "ann", "h", "s", "ann@example.test", None)],
                             ["user_id", "username", "password_hash", "salt", "email",
                              "is_active"], NOW).first()
    assert users.is_active is True and users.updated_at == NOW.date()
    assets = seeds.seed_table(spark, "assets", [(1, "bond", "fixed income", D)],
                              ["asset_id", "asset_name", "asset_class", "as_of_date"], NOW).first()
    assert assets.created_at == NOW and assets.region_id is None


def test_link_by_name_drops_unmatched_silently(spark):
    users = spark.createDataFrame([(10, "Ann"), (11, "bob")], "user_id long, username string")
    companies = spark.createDataFrame([(5, "Alpha")], "company_id long, company_name string")
    rows = spark.createDataFrame([("ann ", "alpha"), ("BOB", None), ("carl", "alpha"),
                                  ("bob", "Omega")], "username string, company_name string")
    got = link_by_name(rows, [("username", users, "username", "user_id", False),
                              ("company_name", companies, "company_name", "company_id", True)])
    assert sorted((r.user_id, r.company_id) for r in got.collect()) == [(10, 5), (11, None)]


def test_new_assets_insert_if_absent(spark):
    schema = "asset_id long, asset_name string, as_of_date date, notes string"
    stored = spark.createDataFrame([(1, "bond", D, None)], schema)
    incoming = spark.createDataFrame([(7, "bond", D, "again"), (9, "fund", D, "b"),
                                      (8, "fund", D, "a"), (10, "fund", dt.date(2024, 2, 1), None)],
                                     schema)
    got = sorted((r.asset_id, r.notes) for r in new_assets(incoming, stored).collect())
    assert got == [(8, "a"), (10, None)]


def test_new_assets_with_repeated_pairs_matches_brute_force(spark):
    schema = "asset_id long, asset_name string, as_of_date date, notes string"
    d2 = dt.date(2024, 2, 1)
    stored_rows = [(1, "bond", D, None)] * 50 + [(2, None, D, "x"), (3, "gold", d2, None)]
    hot = [(100 + i, "fund", D, f"n{i}") for i in range(300)]
    incoming_rows = hot + [(5, "bond", D, "dup"), (6, None, D, "null name"),
                           (4, "gold", D, "other date"), (7, "gold", d2, "stored")]
    got = sorted(tuple(r) for r in new_assets(spark.createDataFrame(incoming_rows, schema),
                                              spark.createDataFrame(stored_rows, schema)).collect())
    stored_pairs = {(n, d) for _, n, d, _ in stored_rows if n is not None}
    first = {}
    for row in sorted(incoming_rows):
        pair = (row[1], row[2])
        if row[1] is not None and pair not in stored_pairs and pair not in first:
            first[pair] = row
    # Null names never equal a stored name, so each null-name pair is kept once.
    expected = sorted(list(first.values()) + [(6, None, D, "null name")])
    assert got == expected


def test_in_regions_and_drop_incomplete(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (None, 3.0)], "region_id long, x double")
    assert in_regions(df, []).count() == 3
    assert [r.region_id for r in in_regions(df, [2]).collect()] == [2]
    assert [r.region_id for r in drop_incomplete(df).collect()] == [1]
    assert drop_incomplete(df, ["region_id"]).count() == 2


def test_grants_for_chosen_users(spark):
    users = spark.createDataFrame([(1, "Ann", True), (2, "bob", False)],
                                  "user_id long, username string, is_active boolean")
    grants = spark.createDataFrame([(1, 1), (2, 1), (1, 3)], "user_id long, role_id long")
    assert acc.grants_for(grants, users).count() == 2
    assert acc.grants_for(grants, users, usernames=["ann  "]).count() == 2
    assert acc.grants_for(grants, users, usernames=["bob"]).count() == 0


def test_scoring_progress(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "article_id long")
    outputs = spark.createDataFrame(
        [(1, "m", [("positive", 1.0)]), (2, "m", None), (3, "other", [("positive", 1.0)])],
        "article_id long, model_id string, probs array<struct<label:string,score:double>>")
    row = sc.scoring_progress(ids, outputs, "m").first()
    assert (row.total, row.done, row.remaining) == (3, 1, 2)


def test_wide_frame_to_observations_keeps_nulls(spark):
    from sentimacro.operators.timeseries import wide_to_observations
    wide = spark.createDataFrame([(D, 1.0, None), (dt.date(2024, 2, 1), None, None)],
                                 "Date date, CPIAUCSL double, UNRATE double")
    obs = wide_to_observations(wide, "USMACRO", NOW, ["CPIAUCSL", "UNRATE"]).collect()
    assert len(obs) == 4
    assert {r.series_code for r in obs if r.value is None} == {"CPIAUCSL", "UNRATE"}


def test_head_and_tail_previews(spark):
    from sentimacro.operators.retrieval import top_n
    df = spark.createDataFrame([(i, f"r{i}") for i in range(10)], "k long, v string")
    assert [r.k for r in top_n(df, ["k"], 3).collect()] == [0, 1, 2]
    assert [r.k for r in top_n(df, ["k"], 3, tail=True).collect()] == [7, 8, 9]
