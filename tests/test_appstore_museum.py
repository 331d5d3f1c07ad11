"""App-store and museum jobs against their DuckDB statements, and their stated properties."""

from __future__ import annotations

import pytest
from oracle import assert_same, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from multimodel.operators.integrity import KeyViolation
from multimodel.plans import appstore as a
from multimodel.plans import museum as m
from multimodel.sources.sinks import TableVersions

ORACLE_CASES = [
    (a.app_listing_reconcile, a.APP_LISTING_RECONCILE_SQL, False),
    (m.artist_merge_reimports, m.ARTIST_MERGE_REIMPORTS_SQL, True),
    (a.app_category_titles, a.APP_CATEGORY_TITLES_SQL, False),
    (m.artist_artwork_counts, m.ARTIST_ARTWORK_COUNTS_SQL, False),
    (a.app_pricing_summary, a.APP_PRICING_SUMMARY_SQL, False),
    (a.app_store_publish, a.APP_STORE_PUBLISH_SQL, True),
    (a.app_store_load, a.APP_STORE_LOAD_SQL, True),
    (a.apps_top_rated, a.APPS_TOP_RATED_SQL, False),
    (a.app_insert_related, a.APP_INSERT_RELATED_SQL, True),
    (a.plan_price_halving, a.PLAN_PRICE_HALVING_SQL, True),
    (a.app_delete_cascade, a.APP_DELETE_CASCADE_SQL, True),
    (a.app_category_fk_audit, a.APP_CATEGORY_FK_AUDIT_SQL, False),
    (a.apps_cluster_by_rating, a.APPS_CLUSTER_BY_RATING_SQL, True),
    (a.pricing_plans_bulk_insert, a.PRICING_PLANS_BULK_INSERT_SQL, True),
    (m.artists_cluster_by_years, m.ARTISTS_CLUSTER_BY_YEARS_SQL, True),
    (m.museum_normalize, m.MUSEUM_NORMALIZE_SQL, True),
    (m.artwork_dates_standardize, m.ARTWORK_DATES_STANDARDIZE_SQL, True),
    (m.artist_set_fields, m.ARTIST_SET_FIELDS_SQL, True),
    (m.artist_delete_where, m.ARTIST_DELETE_WHERE_SQL, True),
    (m.artist_replace_document, m.ARTIST_REPLACE_DOCUMENT_SQL, True),
    (m.artist_distinct_gender, m.ARTIST_DISTINCT_GENDER_SQL, False),
    (m.artist_gender_counts, m.ARTIST_GENDER_COUNTS_SQL, False),
    (m.artist_find_one, m.ARTIST_FIND_ONE_SQL, False),
    (m.artists_by_nationality_excluding, m.ARTISTS_BY_NATIONALITY_EXCLUDING_SQL, False),
    (m.artists_begin_end_range, m.ARTISTS_BEGIN_END_RANGE_SQL, False),
    (m.artists_by_name_list, m.ARTISTS_BY_NAME_LIST_SQL, False),
    (m.artists_gender_or_null_sorted, m.ARTISTS_GENDER_OR_NULL_SORTED_SQL, False),
    (m.artworks_by_constituent_latest, m.ARTWORKS_BY_CONSTITUENT_LATEST_SQL, False),
    (m.artworks_by_constituent_and_class, m.ARTWORKS_BY_CONSTITUENT_AND_CLASS_SQL, False),
    (m.artworks_any_artist, m.ARTWORKS_ANY_ARTIST_SQL, False),
    (m.artworks_all_artists, m.ARTWORKS_ALL_ARTISTS_SQL, False),
    (m.artworks_no_artist, m.ARTWORKS_NO_ARTIST_SQL, False),
    (m.artworks_per_nationality, m.ARTWORKS_PER_NATIONALITY_SQL, False),
]


@pytest.mark.parametrize("job,sql,writes", ORACLE_CASES, ids=[j.__name__ for j, _, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tmp_path, job, sql, writes, folder):
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir, out_dir=str(tmp_path / "out")) if writes else job(spark, data_dir)
    assert_same(df, data_dir, sql)


def test_sorted_outputs_are_in_order(spark, odd):
    rows = m.artists_gender_or_null_sorted(spark, odd).collect()
    keys = [(r["Gender"] is not None, r["Gender"] or "", r["_id"]) for r in rows]
    assert keys == sorted(keys)


def test_any_and_none_partition_artworks(spark, odd):
    total = spark.read.parquet(f"{odd}/artworks.parquet").count()
    assert m.artworks_any_artist(spark, odd).count() + m.artworks_no_artist(spark, odd).count() == total


def test_insert_documents_adds_two_partial_rows(spark, odd, tmp_path):
    out = m.artist_insert_documents(spark, odd, out_dir=str(tmp_path / "o"))
    before = spark.read.parquet(f"{odd}/artists.parquet")
    assert out.count() == before.count() + 2
    new = out.join(before.select("_id"), "_id", "left_anti")
    assert sorted(r["DisplayName"] for r in new.collect()) == ["Mira Castellan", "Oren Vask"]
    assert new.where(F.col("ConstituentID").isNotNull() | F.col("ULAN").isNotNull()).count() == 0
    assert out.select("_id").distinct().count() == out.count()


def test_bulk_insert_refuses_repeated_ids(spark, tmp_path):
    # two made-up plans sharing one id
    plans = spark.createDataFrame([("x", "a", "Free", 0.0), ("x", "b", "Pro", 9.0)],
                                  "id string, app_id string, title string, price double")
    folder = tmp_path / "tables"
    plans.write.parquet(str(folder / "pricing_plans.parquet"))
    with pytest.raises(KeyViolation):
        a.pricing_plans_bulk_insert(spark, str(folder), out_dir=str(tmp_path / "o"))


def test_cascade_leaves_no_reference(spark, odd, tmp_path):
    out = str(tmp_path / "o")
    a.app_delete_cascade(spark, odd, out_dir=out)
    from multimodel.sources.sinks import TableVersions
    versions = TableVersions(spark, out)
    _, victim = duckdb_rows(odd, "SELECT app_id FROM pricing_plans GROUP BY app_id "
                                 "ORDER BY count(*) DESC, app_id LIMIT 1")
    (vid,), = victim.keys()
    assert versions.read("apps").where(F.col("id") == vid).count() == 0
    for t in ("app_categories", "key_benefits", "pricing_plans"):
        assert versions.read(t).where(F.col("app_id") == vid).count() == 0


def test_cluster_by_rating_gives_disjoint_file_ranges(spark, odd, tmp_path):
    apps = a.apps_cluster_by_rating(spark, odd, out_dir=str(tmp_path / "o"), files=4)
    ranges = sorted((r["lo"], r["hi"]) for r in apps.where(F.col("rating").isNotNull())
                    .groupBy(F.input_file_name()).agg(F.min("rating").alias("lo"),
                                                      F.max("rating").alias("hi")).collect())
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_app_documents(spark, odd, tmp_path):
    docs = a.app_catalog_documents(spark, odd, out_dir=str(tmp_path / "o"))
    _, n_apps = duckdb_rows(odd, "SELECT count(DISTINCT id) FROM apps")
    assert docs.count() == list(n_apps)[0][0]
    flat = docs.select("id", F.inline("benefits"))
    _, expected = duckdb_rows(odd, "SELECT app_id, title, description FROM key_benefits "
                                   "WHERE app_id IN (SELECT id FROM apps)")
    assert spark_rows(flat) == expected
    first = docs.where(F.size("benefits") > 1).select("benefits").first()["benefits"]
    keys = [(b["title"] is None, b["title"] or "", b["description"] is None,
             b["description"] or "") for b in first]
    assert keys == sorted(keys)
    assert_same(docs.select("id", F.explode("categories").alias("category_id")), odd, """
        SELECT DISTINCT app_id AS id, category_id FROM app_categories
        WHERE app_id IN (SELECT id FROM apps) AND category_id IS NOT NULL""")
    plans = docs.select("id", F.inline("plans"))
    _, expected_plans = duckdb_rows(odd, "SELECT app_id, id, title, price FROM pricing_plans "
                                         "WHERE app_id IN (SELECT id FROM apps)")
    assert spark_rows(plans) == expected_plans


def test_distinct_artists_estimate_within_bound(spark, odd):
    est = {r[0]: r[1] for r in m.artwork_distinct_artists_approx(spark, odd).collect()}
    _, exact = duckdb_rows(odd, "SELECT Classification, count(DISTINCT cid) FROM "
                                "(SELECT Classification, unnest(ConstituentID) AS cid FROM artworks "
                                " UNION ALL SELECT Classification, NULL FROM artworks) "
                                "GROUP BY Classification")
    exact = dict(exact.keys())
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_related_rows_are_written_together_or_not_at_all(spark, odd, tmp_path):
    from multimodel.sources.sinks import TableVersions
    a.app_insert_related(spark, odd, out_dir=str(tmp_path / "o"))
    stored = TableVersions(spark, str(tmp_path / "o"))
    new = a.NEW_APP["id"]
    assert stored.read("apps").where(F.col("id") == new).first().asDict() == a.NEW_APP
    assert stored.read("pricing_plans").where(F.col("app_id") == new).first().asDict() == {"app_id": new, **a.NEW_PLAN}
    assert stored.read("key_benefits").where(F.col("app_id") == new).first().asDict() == {"app_id": new, **a.NEW_BENEFIT}
    assert stored.read("app_categories").where(F.col("app_id") == new).count() == 1
    # the same tables, but with the new app's id already in use
    for name in ("apps", "app_categories", "key_benefits", "pricing_plans"):
        stored.read(name).write.parquet(str(tmp_path / "used" / f"{name}.parquet"))
    counts = a.app_insert_related(spark, str(tmp_path / "used"), out_dir=str(tmp_path / "refused")).collect()
    assert len(counts) == 4 and all(r["rows_before"] == r["rows_after"] for r in counts)
    assert not (tmp_path / "refused").exists()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_app_pages_hold_every_child_once(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    pages = a.app_catalog_pages(spark, data_dir, out_dir=str(tmp_path / "o"), page_size=5)
    known = "app_id IN (SELECT id FROM apps)"
    sql = {"categories": f"SELECT DISTINCT app_id, category_id FROM app_categories WHERE {known}",
           "benefits": f"SELECT app_id, title, description FROM key_benefits WHERE {known}",
           "plans": f"SELECT app_id, id, title, price FROM pricing_plans WHERE {known}"}
    for kind, statement in sql.items():
        child = F.explode(kind).alias("category_id") if kind == "categories" else F.inline(kind)
        assert_same(pages.select(F.col("id").alias("app_id"), child), data_dir, statement)
        assert_same(spark.read.parquet(str(tmp_path / "o" / kind)).drop("page"), data_dir, statement)
    assert_same(pages.select("id", "title", "developer", "rating").distinct(), data_dir,
                "SELECT DISTINCT id, title, developer, rating FROM apps")
    size = F.size("categories") + F.size("benefits") + F.size("plans")
    counts = pages.groupBy("id").agg(F.max("page").alias("last"), F.count("*").alias("n"), F.max(size).alias("most"), F.min(size).alias("least"))
    assert counts.where("last <> n or most > 5 or (least = 0 and n > 1)").isEmpty()


def test_published_app_store_tables(spark, odd, tmp_path):
    a.app_store_publish(spark, odd, out_dir=str(tmp_path / "o"))
    versions = TableVersions(spark, f"{tmp_path}/o/tables")
    features, plans, apps = (versions.read(t) for t in ("pricing_plan_features", "pricing_plans", "apps"))
    assert features.join(plans, (F.col("id") == F.col("pricing_plan_id")) & (plans.app_id == features.app_id),
                         "left_anti").count() == 0
    assert plans.join(apps, plans.app_id == apps.id, "left_anti").count() == 0
    assert apps.count() == apps.distinct().count() > 0
    assert versions.read("reviews_rejected").where("reason <> 'unknown_app'").count() == 0
