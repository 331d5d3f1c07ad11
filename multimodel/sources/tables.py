"""Declared schemas of the raw tables and a reader that enforces them.

Reading Parquet with a declared schema makes Spark fail on a column whose stored type does not fit,
instead of silently inferring something else, and lets the scan prune unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared column types of each input table, in storage order.
SCHEMAS: dict[str, str] = {
    # college records, every value text except credits and the load times
    "student_raw": "sid string, fname string, lname string, dob string, status string, "
                   "updated_at timestamp_ntz",
    "instructor_raw": "tid string, name string, dept string",
    "class_raw": "sid string, cno string, cname string, credits bigint, grade string, "
                 "loaded_at timestamp_ntz",
    "teaches": "tid string, cno string",
    # app store
    "apps": "id string, url string, title string, developer string, developer_link string, "
            "icon string, rating double, reviews_count bigint",
    "app_categories": "app_id string, category_id string",
    "key_benefits": "app_id string, title string, description string",
    "pricing_plans": "id string, app_id string, title string, price double",
    "reviews": "id string, app_id string, author string, rating bigint, posted_at timestamp_ntz, "
               "body string, helpful_count bigint",
    # museum documents
    "artists": "_id string, ConstituentID bigint, DisplayName string, ArtistBio string, "
               "Nationality string, Gender string, BeginDate bigint, EndDate bigint, "
               "ULAN string, WikiQID string",
    "artworks": "_id string, Title string, Artist array<string>, ConstituentID array<bigint>, "
                "Classification string, Date string",
    # movie graph
    "movie_nodes": "id string, labels array<string>, name string, title string, released bigint",
    "movie_edges": "edge_id string, src string, dst string, type string, roles array<string>",
}

COLLEGE_RAW_TABLES = ("student_raw", "class_raw", "instructor_raw", "teaches")
APP_STORE_TABLES = ("apps", "app_categories", "key_benefits", "pricing_plans")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (or as stored, if none is declared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | tuple[str, ...]) -> None:
    """Register each table as a temporary view of its own name, so that ``spark.sql`` can use it
    as a pipeline input; Catalyst plans the SQL exactly like the DataFrame calls."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def scan_query(spark: SparkSession, data_dir: str, sql: str,
               names: list[str] | tuple[str, ...]) -> DataFrame:
    """The result of ``sql`` over the named tables of ``data_dir``, as a DataFrame."""
    register_tables(spark, data_dir, names)
    return spark.sql(sql)
