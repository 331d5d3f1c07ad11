"""Tables kept current from streams of files, with Spark's own streaming state.

A file stream reads new input files as they arrive and aggregates them per key: counts, or the latest
row. Spark keeps the aggregates in its state store, under the stream's checkpoint. Each micro-batch
appends the keys that it changed, with their new values and its batch id, to the table ``changes``;
the current table is the last change of every key.

- Spark's checkpoint records which files each batch id covered and the state after it. After a stop
  the next run reads only new files, and an interrupted batch is run again on the same state.
- Changes hold whole values, not differences. A batch that is run again appends equal rows, so that
  nothing is counted twice, and nothing is ever overwritten or removed.
- Late and out-of-order rows need no watermark: a key keeps its greatest version or adds to its
  count, whichever order the rows arrive in. The state has one entry per key of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from multimodel.functions.predicates import micros
from multimodel.operators.relational import latest_per_key
from multimodel.session import new_location
from multimodel.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir`` (a file or a folder of files).

    The one-name glob keeps other tables of the folder out of the stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def folder_stream(spark: SparkSession, folder: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def keep_current(table: DataFrame, keys: list[str], root: str) -> DataFrame:
    """Run the aggregated stream ``table`` over every file available now; return its current rows.

    ``table`` has one row per ``keys``. Running it again with the same ``root`` goes on where the last
    run ended.
    """
    spark, changes = table.sparkSession, f"{root}/changes"
    stamped = table.withColumn("batch", F.lit(0).cast("long"))
    spark.createDataFrame([], stamped.schema).write.mode("ignore").parquet(changes)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(changes)

    (table.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return latest_per_key(spark.read.schema(stamped.schema).parquet(changes), keys, ["batch"],
                          [c for c in table.columns if c not in keys])


# ---------------------------------------------------------------------------------------------
# Jobs

def course_enrolment_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrolment lines per course and load day, kept current as the enrolment table streams in.

    Every line counts toward the day of its own ``loaded_at``, however late it arrives.
    """
    root = out_dir.rstrip("/") if out_dir else new_location(spark, "course_day_counts")
    lines = table_stream(spark, data_dir, "class_raw", max_files_per_trigger) \
        .select("cno", F.to_date("loaded_at").alias("day"))
    return keep_current(lines.groupBy("cno", "day").agg(F.count("*").alias("lines")), ["cno", "day"], root)


COURSE_ENROLMENT_COUNTS_STREAM_SQL = """
SELECT cno, CAST(loaded_at AS DATE) AS day, count(*) AS lines FROM class_raw GROUP BY cno, day
"""


def student_changes_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Student document table kept current from a stream of record versions, keyed by sid.

    The greatest ``updated_at`` wins (ties by status, dob, lname, fname, NULL lowest), so an older
    version arriving after a newer one never replaces it.
    """
    root = out_dir.rstrip("/") if out_dir else new_location(spark, "student_stream")
    changes = table_stream(spark, data_dir, "student_raw", max_files_per_trigger)
    latest = latest_per_key(changes, ["sid"], ["updated_at", "status", "dob", "lname", "fname"],
                            ["fname", "lname", "dob", "status", "updated_at"])
    return keep_current(latest, ["sid"], root).select("sid", "fname", "lname", "dob", "status", "updated_at")


def takes_streaming_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Takes kept current from the enrolment stream: per (sid, cno) the latest line's grade.

    Lines without a student id are ignored; ties on the load time go to the greatest grade.
    """
    root = out_dir.rstrip("/") if out_dir else new_location(spark, "takes_stream")
    lines = table_stream(spark, data_dir, "class_raw", max_files_per_trigger) \
        .where(F.col("sid").isNotNull())
    latest = latest_per_key(lines, ["sid", "cno"], ["loaded_at", "grade"], ["grade", "loaded_at"])
    return keep_current(latest, ["sid", "cno"], root).select("sid", "cno", "grade", "loaded_at")


TAKES_STREAMING_INGEST_SQL = """
SELECT sid, cno, grade, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sid, cno
    ORDER BY loaded_at DESC, grade DESC NULLS LAST) AS rn
  FROM class_raw WHERE sid IS NOT NULL) WHERE rn = 1
"""


def review_bursts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None, gap_hours: int = 6) -> DataFrame:
    """Reviews of each app grouped into bursts, kept current as reviews stream in, in any order.

    A review more than ``gap_hours`` after the one before starts a new burst. Reviews within one stretch
    of that length always belong together, so the stream only counts reviews per app and stretch. Bursts
    are then chains of stretches, of which even the most reviewed app has few. A late review may thus join
    two bursts. Reviews with an id that was seen before are ignored.
    """
    root = out_dir.rstrip("/") if out_dir else new_location(spark, "review_bursts")
    gap = gap_hours * 3_600_000_000
    reviews = (table_stream(spark, data_dir, "reviews", max_files_per_trigger).dropDuplicates(["id"])
               .withColumn("stretch", F.floor(micros("posted_at") / gap)))
    stretches = keep_current(
        reviews.groupBy("app_id", "stretch").agg(
            F.min("posted_at").alias("first_at"), F.max("posted_at").alias("last_at"), F.count("*").alias("reviews"),
            F.count_if(F.col("rating") <= 2).alias("low_reviews")), ["app_id", "stretch"], root)
    in_order = Window.partitionBy("app_id").orderBy("stretch")
    pause = micros("first_at") - micros(F.lag("last_at").over(in_order))
    return (stretches.withColumn("starts", (pause > gap).cast("int")).withColumn("burst", F.sum("starts").over(in_order))
            .groupBy("app_id", F.coalesce("burst", F.lit(0)).alias("burst"))
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("reviews").alias("reviews"),
                 F.sum("low_reviews").alias("low_reviews")).drop("burst"))


REVIEW_BURSTS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT id, app_id, posted_at, rating FROM reviews),
g AS (SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY app_id ORDER BY posted_at, id) > INTERVAL 6 HOUR AS starts FROM r),
b AS (SELECT *, sum(coalesce(starts, false)::INT) OVER (PARTITION BY app_id ORDER BY posted_at, id) AS burst FROM g)
SELECT app_id, min(posted_at) AS first_at, max(posted_at) AS last_at, count(*) AS reviews,
       count(*) FILTER (rating <= 2) AS low_reviews
FROM b GROUP BY app_id, burst
"""
