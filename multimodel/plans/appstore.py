"""App-store jobs: load the catalogue, query it, and change it across several tables at once.

Tables: ``apps`` (some apps loaded twice as identical rows), ``app_categories``,
``key_benefits`` and ``pricing_plans``, whose ``app_id`` refers to ``apps.id`` without being
enforced. A change to several tables validates every new row first, then writes all tables under
one new version that becomes visible only when its commit record is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.operators.changes import delete_cascade, insert_rows, update_where
from multimodel.operators.integrity import (KeyViolation, assert_insertable, audit_foreign_key, cluster_by_column,
                                            conform_schema)
from multimodel.operators.nested import nest_children, number_pages, sorted_structs
from multimodel.operators.relational import table_counts, top_k
from multimodel.session import new_location
from multimodel.sources.files import load_csv_discovered, load_csv_jagged
from multimodel.sources.sinks import TableVersions, write_table, write_tables
from multimodel.sources.tables import APP_STORE_TABLES, SCHEMAS, read_table

# The app added by ``app_insert_related``: its listing, key benefit and pricing plan.
NEW_APP = {
    "id": "00000000-ffff-4000-8000-000000000001",
    "url": "https://apps.market.example/restock-notices",
    "title": "Restock Notices",
    "developer": "Example Labs",
    "developer_link": "https://apps.market.example/partners/developer-example",
    "icon": None,
    "rating": None,
    "reviews_count": 0,
}
NEW_BENEFIT = {"title": "Sell Again Sooner", "description": "Alerts when sold-out items return"}
NEW_PLAN = {"id": "00000000-ffff-4000-8000-000000000002", "title": "Free Trial", "price": 14.99}


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_location(spark, job)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in APP_STORE_TABLES}


def app_store_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the four app-store tables as they are, with their types; ``(table_name, rows)``."""
    out = _out(spark, out_dir, "app_store_load")
    tables = _tables(spark, data_dir)
    stored = write_tables({f"{out}/{name}": df for name, df in tables.items()})
    return table_counts(dict(zip(tables, stored.values())))


APP_STORE_LOAD_SQL = """
SELECT 'apps' AS table_name, count(*) AS rows FROM apps
UNION ALL SELECT 'app_categories', count(*) FROM app_categories
UNION ALL SELECT 'key_benefits', count(*) FROM key_benefits
UNION ALL SELECT 'pricing_plans', count(*) FROM pricing_plans
"""


def apps_top_rated(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-rated apps (rating descending, then id); repeated app rows count once."""
    apps = read_table(spark, data_dir, "apps").where(F.col("rating").isNotNull()) \
        .select("id", "title", "developer", "rating").distinct()
    return top_k(apps, [F.desc("rating"), F.asc("id")], k)


APPS_TOP_RATED_SQL = """
SELECT DISTINCT id, title, developer, rating FROM apps WHERE rating IS NOT NULL
ORDER BY rating DESC, id LIMIT 10
"""


def most_used_category(app_categories: DataFrame) -> DataFrame:
    """One row: the category_id with the most assignment rows (ties: least id)."""
    return app_categories.groupBy("category_id").agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), "category_id").limit(1).select("category_id")


def app_insert_related(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add one app with its category, key benefit and pricing plan to four tables together.

    Checks first: the app id must be new to ``apps`` and the plan id new to ``pricing_plans``.
    If a check fails nothing is written. Otherwise all four tables are written, rows bound by
    column name, under one new committed version. Returns ``(table_name, rows_before,
    rows_after)``.
    """
    out = _out(spark, out_dir, "app_store_versions")
    tables = _tables(spark, data_dir)
    app_id = NEW_APP["id"]
    new_rows = {
        "apps": spark.createDataFrame([NEW_APP], SCHEMAS["apps"]),
        "app_categories": most_used_category(tables["app_categories"])
        .select(F.lit(app_id).alias("app_id"), "category_id"),
        "key_benefits": spark.createDataFrame([{"app_id": app_id, **NEW_BENEFIT}],
                                              SCHEMAS["key_benefits"]),
        "pricing_plans": spark.createDataFrame([{"app_id": app_id, **NEW_PLAN}],
                                               SCHEMAS["pricing_plans"]),
    }
    before = table_counts(tables, count_col="rows_before")
    # The new keys are literals, so each check is a filter pushed down to the Parquet scan.
    clashes = tables["apps"].where(F.col("id") == app_id).select("id").unionByName(
        tables["pricing_plans"].where(F.col("id") == NEW_PLAN["id"]).select("id"))
    if clashes.limit(1).count():
        return before.withColumn("rows_after", F.col("rows_before"))
    versions = TableVersions(spark, out)
    version = versions.commit({name: insert_rows(tables[name], rows).table
                               for name, rows in new_rows.items()})
    after = table_counts({name: versions.read(name, version) for name in tables},
                         count_col="rows_after")
    return before.join(after, "table_name")


APP_INSERT_RELATED_SQL = """
WITH ok AS (
  SELECT NOT EXISTS (SELECT 1 FROM apps WHERE id = '00000000-ffff-4000-8000-000000000001')
     AND NOT EXISTS (SELECT 1 FROM pricing_plans WHERE id = '00000000-ffff-4000-8000-000000000002')
     AS ok),
c AS (
  SELECT 'apps' AS table_name, count(*) AS n FROM apps
  UNION ALL SELECT 'app_categories', count(*) FROM app_categories
  UNION ALL SELECT 'key_benefits', count(*) FROM key_benefits
  UNION ALL SELECT 'pricing_plans', count(*) FROM pricing_plans)
SELECT table_name, n AS rows_before,
       n + CASE WHEN (SELECT ok FROM ok) THEN 1 ELSE 0 END AS rows_after FROM c
"""


def plan_price_halving(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New pricing-plan table with every paid plan's price halved (condition on the old price).

    The table goes to a new location; the number of updated rows is stored beside it.
    """
    out = _out(spark, out_dir, "pricing_plans")
    plans = read_table(spark, data_dir, "pricing_plans")
    change = update_where(plans, F.col("price") > 0, {"price": F.col("price") / 2})
    return change.store(f"{out}/pricing_plans", f"{out}/updated_rows")


PLAN_PRICE_HALVING_SQL = """
SELECT id, app_id, title, CASE WHEN price > 0 THEN price / 2 ELSE price END AS price
FROM pricing_plans
"""


def app_with_most_plans(pricing_plans: DataFrame) -> DataFrame:
    """One row: the app_id with the most pricing plans (ties: least id)."""
    return pricing_plans.groupBy("app_id").agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), "app_id").limit(1).select("app_id")


def app_delete_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove one app (the one with the most plans) and every row referring to it.

    All four tables are rewritten by anti joins against the one-row id set and committed as one
    version. Returns ``(table_name, deleted)``.
    """
    out = _out(spark, out_dir, "app_store_versions")
    tables = _tables(spark, data_dir)
    # stored once, so that the eight joins below read one row instead of re-ranking every plan
    victim = write_table(app_with_most_plans(tables["pricing_plans"]),
                         f"{out}/victim-{TableVersions.new_version_id()}")
    keys = {"apps": "id", "app_categories": "app_id", "key_benefits": "app_id",
            "pricing_plans": "app_id"}
    cascade = delete_cascade({name: (df, keys[name]) for name, df in tables.items()},
                             F.broadcast(victim))
    versions = TableVersions(spark, out)
    version = versions.new_version_id()
    counts = write_table(cascade.deleted, f"{out}/deleted-{version}")
    versions.commit(cascade.tables, version=version)
    return counts


APP_DELETE_CASCADE_SQL = """
WITH v AS (SELECT app_id FROM pricing_plans GROUP BY app_id ORDER BY count(*) DESC, app_id LIMIT 1)
SELECT 'apps' AS table_name, count(*) FILTER (WHERE id IN (SELECT app_id FROM v)) AS deleted FROM apps
UNION ALL SELECT 'app_categories', count(*) FILTER (WHERE app_id IN (SELECT app_id FROM v)) FROM app_categories
UNION ALL SELECT 'key_benefits', count(*) FILTER (WHERE app_id IN (SELECT app_id FROM v)) FROM key_benefits
UNION ALL SELECT 'pricing_plans', count(*) FILTER (WHERE app_id IN (SELECT app_id FROM v)) FROM pricing_plans
"""


def app_category_fk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category assignments (repeats kept) whose app_id names no app; NULL app ids pass."""
    return audit_foreign_key(read_table(spark, data_dir, "app_categories"),
                             read_table(spark, data_dir, "apps"), ["app_id"], ["id"])


APP_CATEGORY_FK_AUDIT_SQL = """
SELECT app_id, category_id FROM app_categories
WHERE app_id IS NOT NULL AND app_id NOT IN (SELECT id FROM apps)
"""


def apps_cluster_by_rating(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           files: int | None = None) -> DataFrame:
    """The apps table rewritten range-partitioned and sorted by rating, contents unchanged.

    Each file covers a narrow rating range, so a rating filter skips most files by their
    Parquet statistics.
    """
    out = _out(spark, out_dir, "apps_by_rating")
    return cluster_by_column(read_table(spark, data_dir, "apps"), "rating", f"{out}/apps", files, then="id")


APPS_CLUSTER_BY_RATING_SQL = "SELECT * FROM apps"


def pricing_plans_bulk_insert(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Insert every pricing plan into an empty plan table, bound by column name.

    The batch is refused (``KeyViolation``) if an id repeats within it or exists in the target;
    otherwise the stored table after the insert is returned.
    """
    out = _out(spark, out_dir, "pricing_plans_insert")
    target = spark.createDataFrame([], SCHEMAS["pricing_plans"])
    batch = read_table(spark, data_dir, "pricing_plans")
    assert_insertable(batch, ["id"], target)
    return write_table(insert_rows(target, batch).table, f"{out}/pricing_plans")


PRICING_PLANS_BULK_INSERT_SQL = "SELECT id, app_id, title, price FROM pricing_plans"


def app_document_table(apps: DataFrame, app_categories: DataFrame, key_benefits: DataFrame,
                       pricing_plans: DataFrame) -> DataFrame:
    """One document per app with its sorted categories, key benefits and pricing plans.

    Repeated app rows are identical, so one per id is kept. Children whose app_id is not an app
    appear nowhere; an app without children gets empty arrays.
    """
    docs = apps.select("id", "title", "developer", "rating").dropDuplicates(["id"])
    docs = nest_children(docs, app_categories, "id", "app_id", "categories",
                         F.array_sort(F.collect_set("category_id")))
    docs = nest_children(docs, key_benefits, "id", "app_id", "benefits",
                         sorted_structs(["title", "description"],
                                        [("title", "asc_nulls_last"),
                                         ("description", "asc_nulls_last")]))
    return nest_children(docs, pricing_plans, "id", "app_id", "plans",
                         F.sort_array(F.collect_list(F.struct("id", "title", "price"))))


def app_catalog_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """App document table: each app nesting its categories, key benefits and pricing plans."""
    out = _out(spark, out_dir, "app_documents")
    t = _tables(spark, data_dir)
    docs = app_document_table(t["apps"], t["app_categories"], t["key_benefits"], t["pricing_plans"])
    return write_table(docs, f"{out}/apps")


def app_catalog_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      page_size: int = 100) -> DataFrame:
    """App documents in pages of at most ``page_size`` categories, benefits and plans together.

    Apps of any size fit a document store this way. Every page repeats the app's title, developer and
    rating; an app without children has one empty page. The children are also stored as flat
    tables, ``categories``, ``benefits`` and ``plans``, with one row each and the page it is on.
    """
    out = _out(spark, out_dir, "app_pages")
    t = _tables(spark, data_dir)
    apps = t["apps"].select("id", "title", "developer", "rating").dropDuplicates(["id"])
    kinds = {
        "categories": (t["app_categories"].select("app_id", "category_id").distinct(), F.col("category_id")),
        "benefits": (t["key_benefits"], F.struct("title", "description")),
        "plans": (t["pricing_plans"], F.struct("id", "title", "price")),
    }
    children = None
    for kind, (rows, child) in kinds.items():
        own = rows.select(F.col("app_id").alias("id"), child.alias(kind))
        children = own if children is None else children.unionByName(own, allowMissingColumns=True)
    known = children.join(apps.select("id"), "id", "left_semi")
    paged = write_table(number_pages(known, "id", page_size), f"{out}/children")
    pages = paged.groupBy("id", "page").agg(*(F.collect_list(kind).alias(kind) for kind in kinds))
    documents = apps.join(pages, "id", "left").select(
        "id", F.coalesce("page", F.lit(1)).cast("bigint").alias("page"), "title", "developer", "rating",
        *(F.coalesce(kind, F.array().cast(pages.schema[kind].dataType)).alias(kind) for kind in kinds))
    flat = {kind: paged.where(F.col(kind).isNotNull()).select(F.col("id").alias("app_id"), "page", F.col(kind).alias("child"))
            for kind in kinds}
    flat = {kind: df.select("app_id", "page", F.col("child").alias("category_id") if kind == "categories" else "child.*")
            for kind, df in flat.items()}
    stored = write_tables({f"{out}/pages": documents, **{f"{out}/{kind}": df for kind, df in flat.items()}})
    return stored[f"{out}/pages"]


# Reviews as other stores export them.
IMPORTED_REVIEWS_CSV_SCHEMA = ("id string, app_id string, author string, body string, posted_at timestamp_ntz, "
                               "rating bigint")


def load_imported_reviews(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load a CSV file of reviews, with a header, whose texts may contain line breaks.

    Missing last fields become NULL. Records with more than six fields, or with values that do not
    fit, are stored apart with their whole text. Returns the stored typed rows.
    """
    out = _out(spark, out_dir, "imported_reviews_csv")
    return load_csv_jagged(spark, path, IMPORTED_REVIEWS_CSV_SCHEMA, header=True).store(f"{out}/imported_reviews").rows


def app_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: its number of pricing plans, cheapest and dearest price, and whether a plan is free
    (price 0). Apps without plans get 0, NULL prices and false; plans of unknown apps are left out.
    """
    plans = read_table(spark, data_dir, "pricing_plans").groupBy("app_id").agg(
        F.count(F.lit(1)).alias("plans"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.coalesce(F.max(F.col("price") == 0), F.lit(False)).alias("has_free"))
    apps = read_table(spark, data_dir, "apps").select("id", "title").distinct()
    return apps.join(plans, apps["id"] == plans["app_id"], "left").select(
        "id", "title", F.coalesce("plans", F.lit(0)).cast("bigint").alias("plans"),
        "min_price", "max_price", F.coalesce("has_free", F.lit(False)).alias("has_free"))


APP_PRICING_SUMMARY_SQL = """
WITH p AS (SELECT app_id, count(*) AS plans, min(price) AS min_price, max(price) AS max_price,
                  coalesce(bool_or(price = 0), false) AS has_free
           FROM pricing_plans GROUP BY app_id)
SELECT a.id, a.title, CAST(coalesce(p.plans, 0) AS BIGINT) AS plans, p.min_price, p.max_price,
       coalesce(p.has_free, false) AS has_free
FROM (SELECT DISTINCT id, title FROM apps) a LEFT JOIN p ON p.app_id = a.id
"""


def app_category_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category assignment with its category's title, NULL for an unknown category."""
    titles = read_table(spark, data_dir, "categories").select(F.col("id").alias("category_id"), "title")
    return read_table(spark, data_dir, "app_categories").join(titles, "category_id", "left") \
        .select("app_id", "category_id", "title")


APP_CATEGORY_TITLES_SQL = """
SELECT a.app_id, a.category_id, c.title
FROM app_categories a LEFT JOIN categories c ON c.id = a.category_id
"""


def repair_apps_schema(loaded: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Restore names and types of an apps table that was loaded as eight text columns.

    A missing number reads ``nan``, and whole numbers may end in ``.0``. Writes the repaired table,
    and rows with a value that doesn't fit together with the names of those columns. Returns the
    repaired table.
    """
    out = _out(loaded.sparkSession, out_dir, "apps_schema_repair")
    names = [part.split()[0] for part in SCHEMAS["apps"].split(", ")]
    named = loaded.toDF(*names).withColumns({
        "rating": F.nullif("rating", F.lit("nan")),
        "reviews_count": F.regexp_replace(F.nullif("reviews_count", F.lit("nan")), r"\.0+$", "")})
    return conform_schema(named, SCHEMAS["apps"]).store(f"{out}/apps").rows


APPS_SCHEMA_REPAIR_SQL = "SELECT * FROM apps"


# ---------------------------------------------------------------------------------------------
# Publishing

PUBLISHED_TABLES = ("apps", "categories", "app_categories", "key_benefits", "pricing_plans",
                    "pricing_plan_features", "reviews")


def _with_parents(rows: DataFrame, parents: DataFrame, keys: dict[str, str], reason: str) -> DataFrame:
    """Give ``rows`` a ``reason`` where no row of ``parents`` has their keys; an earlier reason stays.

    ``parents`` is a stored table with one row per key, so that Spark can split the rows of a frequent one.
    """
    known = parents.select(*(F.col(parent).alias(f"_{child}") for child, parent in keys.items()))
    match = [F.col(child) == F.col(f"_{child}") for child in keys]
    missing = F.when(F.col(f"_{next(iter(keys))}").isNull(), F.lit(reason))
    return (rows.join(known, match, "left").withColumn("reason", F.coalesce("reason", missing))
            .select(*rows.columns))


def app_store_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the raw app-store tables as clean ones whose keys hold; returns a count of rows per table.

    Repeated rows are published once. Rows whose app, category or plan is unknown are stored apart,
    with a reason, in ``<table>_rejected``. All tables belong to one version, which replaces the
    version before it only when every table is written and the ids of apps, categories, plans and
    reviews are unique; otherwise ``KeyViolation`` is raised.
    """
    out = _out(spark, out_dir, "app_store_published")
    work = f"{out}/judged/{TableVersions.new_version_id()}"
    rows = {}
    for name in PUBLISHED_TABLES:
        table = read_table(spark, data_dir, name)
        rows[name] = (table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
                      .withColumn("reason", F.lit(None).cast("string")))
    app_ids = write_table(rows["apps"].select("id").distinct(), f"{work}/app_ids")
    category_ids = write_table(rows["categories"].select("id").distinct(), f"{work}/category_ids")
    for name in ("app_categories", "key_benefits", "pricing_plans", "reviews"):
        rows[name] = _with_parents(rows[name], app_ids, {"app_id": "id"}, "unknown_app")
    rows["app_categories"] = _with_parents(rows["app_categories"], category_ids, {"category_id": "id"},
                                           "unknown_category")
    plans = rows["pricing_plans"].where("reason IS NULL").select("id", "app_id").distinct()
    rows["pricing_plan_features"] = _with_parents(
        rows["pricing_plan_features"], write_table(plans, f"{work}/plan_ids"),
        {"pricing_plan_id": "id", "app_id": "app_id"}, "unknown_plan")

    stored = write_tables({f"{work}/{name}": df for name, df in rows.items()})
    judged = {name: stored[f"{work}/{name}"] for name in rows}
    published = {name: df.where("reason IS NULL").drop("copies", "reason") for name, df in judged.items()}
    for name in ("apps", "categories", "pricing_plans", "reviews"):
        if published[name].groupBy("id").count().where("count > 1").limit(1).count():
            raise KeyViolation(f"{name} has different rows with one id")
    rejected = {f"{name}_rejected": df.where("reason IS NOT NULL").drop("copies") for name, df in judged.items()}

    counts = None
    for name, df in judged.items():
        count = df.agg(*(F.coalesce(x, F.lit(0)).cast("long").alias(c) for c, x in (
            ("rows_read", F.sum("copies")), ("repeated", F.sum(F.col("copies") - 1)),
            ("rejected", F.count("reason")), ("published", F.count_if(F.col("reason").isNull())))))
        count = count.select(F.lit(name).alias("table_name"), "*")
        counts = count if counts is None else counts.unionByName(count)
    versions = TableVersions(spark, f"{out}/tables")
    version = versions.commit({**published, **rejected, "row_counts": counts})
    return versions.read("row_counts", version)


APP_STORE_PUBLISH_SQL = """
WITH p AS (SELECT id, app_id FROM pricing_plans WHERE app_id IN (SELECT id FROM apps)),
t AS (
  SELECT 'apps' AS table_name, (SELECT count(*) FROM apps) AS rows_read, count(*) AS kept, 0 AS rejected
  FROM (SELECT DISTINCT * FROM apps)
  UNION ALL SELECT 'categories', (SELECT count(*) FROM categories), count(*), 0 FROM (SELECT DISTINCT * FROM categories)
  UNION ALL SELECT 'app_categories', (SELECT count(*) FROM app_categories), count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM apps WHERE id = app_id) OR NOT EXISTS (SELECT 1 FROM categories WHERE id = category_id))
  FROM (SELECT DISTINCT * FROM app_categories)
  UNION ALL SELECT 'key_benefits', (SELECT count(*) FROM key_benefits), count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM apps WHERE id = app_id)) FROM (SELECT DISTINCT * FROM key_benefits)
  UNION ALL SELECT 'pricing_plans', (SELECT count(*) FROM pricing_plans), count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM apps WHERE id = app_id)) FROM (SELECT DISTINCT * FROM pricing_plans)
  UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM apps WHERE id = app_id)) FROM (SELECT DISTINCT * FROM reviews)
  UNION ALL SELECT 'pricing_plan_features', (SELECT count(*) FROM pricing_plan_features), count(*), count(*) FILTER (
    NOT EXISTS (SELECT 1 FROM p WHERE p.id = f.pricing_plan_id AND p.app_id = f.app_id))
  FROM (SELECT DISTINCT * FROM pricing_plan_features) f)
SELECT table_name, rows_read, rows_read - kept AS repeated, rejected, kept - rejected AS published FROM t
"""


def app_listing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating and review count shown on each app's listing next to those of the collected reviews.

    Repeated apps and reviews count once; apps without reviews stay.
    """
    apps = read_table(spark, data_dir, "apps").select(
        "id", F.col("rating").alias("listed_rating"), F.col("reviews_count").alias("listed_reviews")).distinct()
    collected = (read_table(spark, data_dir, "reviews").select("id", "app_id", "rating").distinct()
                 .groupBy(F.col("app_id").alias("id"))
                 .agg(F.avg("rating").alias("collected_rating"), F.count("*").alias("n")))
    return apps.join(collected, "id", "left").withColumn("collected_reviews", F.coalesce("n", F.lit(0))).select(
        "id", "listed_rating", "collected_rating", (F.col("collected_rating") - F.col("listed_rating")).alias("rating_gap"),
        "listed_reviews", "collected_reviews", (F.col("collected_reviews") - F.col("listed_reviews")).alias("reviews_gap"))


APP_LISTING_RECONCILE_SQL = """
WITH a AS (SELECT id, any_value(rating) AS rating, any_value(reviews_count) AS n FROM apps GROUP BY id),
r AS (SELECT app_id, avg(rating) AS rating, count(*) AS n FROM (
        SELECT id, any_value(app_id) AS app_id, any_value(rating) AS rating FROM reviews GROUP BY id) GROUP BY app_id)
SELECT a.id, a.rating AS listed_rating, r.rating AS collected_rating, r.rating - a.rating AS rating_gap,
       a.n AS listed_reviews, coalesce(r.n, 0) AS collected_reviews, coalesce(r.n, 0) - a.n AS reviews_gap
FROM a LEFT JOIN r ON r.app_id = a.id
"""


def load_undeclared_csv(spark: SparkSession, paths: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Store each CSV file as a table with the column types found in it, and report them.

    ``paths`` maps table names to files or folders. Returns ``table_name``, ``column_name``,
    ``column_type`` and ``filled``.
    """
    out = _out(spark, out_dir, "app_store_csv")
    loaded = {name: load_csv_discovered(spark, path) for name, path in paths.items()}
    write_tables({f"{out}/{name}": rows for name, (rows, _) in loaded.items()})
    reports = [report.select(F.lit(name).alias("table_name"), "*") for name, (_, report) in loaded.items()]
    return reduce(DataFrame.unionByName, reports)
