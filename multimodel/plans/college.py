"""College jobs: load the raw enrolment data, clean it, remodel it into keyed tables and documents.

Inputs are the raw tables ``student_raw``, ``instructor_raw``, ``class_raw`` (one line per student
and class, the largest table, with one course holding about a tenth of the lines) and ``teaches``.
Each job takes a folder of Parquet tables and returns a DataFrame; jobs that store tables write
them to a fresh folder under the shared checkpoint folder unless ``out_dir`` is given.

Every "one row per key" choice is an aggregation with map-side combining, so the hot course never
lands whole in one task. The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from multimodel.functions.dates import parse_date
from multimodel.functions.names import split_name
from multimodel.operators.integrity import (CheckedInsert, KeyViolation, audit_primary_key,
                                            check_batch, conform_schema, drop_header_rows, key_conflicts,
                                            missing_parents)
from multimodel.operators.changes import upsert_by_key
from multimodel.operators.nested import nest_children, sorted_structs
from multimodel.operators.sketches import approx_distinct
from multimodel.operators.relational import (first_per_key, latest_per_key, lookup_by_key,
                                             table_counts)
from multimodel.session import new_location
from multimodel.sources.files import (import_by_position, load_csv_inferred, load_csv_jagged,
                                      load_csv_typed)
from multimodel.sources.sinks import (Checked, TableVersions, write_json_lines, write_run_snapshot,
                                      write_table, write_tables)
from multimodel.sources.tables import COLLEGE_RAW_TABLES, SCHEMAS, read_table, scan_query

# Late enrolments: lines loaded after this time form the batch of ``takes_checked_insert``.
LATE_CUTOFF = "2021-05-31 23:59:59"
HEADER_TID = "tid"
STUDENT_ORDER = ["updated_at", "status", "dob", "lname", "fname"]


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_location(spark, job)


# ---------------------------------------------------------------------------------------------
# Building blocks shared by several jobs

def takes_rows(class_raw: DataFrame) -> DataFrame:
    """Takes link rows ``(sid, cno, grade)``: enrolment lines with a student id, not deduplicated."""
    return class_raw.where(F.col("sid").isNotNull()).select("sid", "cno", "grade")


def choose_class(class_raw: DataFrame) -> DataFrame:
    """Class entity rows: one ``(cno, cname, credits)`` per course, taken from one line.

    The chosen line is the least by name, then credits, NULLs last; ``class_key_conflicts``
    reports the courses where that choice mattered. Distinct variants are found first by a hash
    aggregation combined per partition, so only a few rows per course reach the final pick.
    """
    # The line count rides along in the pick; without it Catalyst would drop the deduplication
    # as redundant (a minimum ignores repeats) and sort every line instead.
    variants = class_raw.groupBy("cno", "cname", "credits").agg(F.count(F.lit(1)).alias("lines"))
    return first_per_key(variants, ["cno"],
                         [("cname", "asc_nulls_last"), ("credits", "asc_nulls_last")],
                         ["cname", "credits", "lines"]).select("cno", "cname", "credits")


def class_groups(class_raw: DataFrame) -> DataFrame:
    """One row per course with all of its ``(cname, credits)`` records, each with its line count.

    The records of a course are kept as distinct variants with a ``copies`` count rather than as
    one element per line, so a course with millions of lines stays a small row.
    """
    variants = class_raw.groupBy("cno", "cname", "credits").agg(F.count(F.lit(1)).alias("copies"))
    return variants.groupBy("cno").agg(
        sorted_structs(["cno", "cname", "credits", "copies"],
                       [("cname", "asc_nulls_last"), ("credits", "asc_nulls_last")])
        .alias("records"))


def latest_students(student_raw: DataFrame) -> DataFrame:
    """One row per sid: its latest version (greatest ``updated_at``, ties by status, dob, lname,
    fname; NULL lowest)."""
    return latest_per_key(student_raw, ["sid"], STUDENT_ORDER,
                          ["fname", "lname", "dob", "status", "updated_at"])


def instructor_parents(instructor_raw: DataFrame) -> DataFrame:
    """One row per instructor id, header line removed; differing rows keep the greatest (name, dept)."""
    clean = drop_header_rows(instructor_raw, "tid", HEADER_TID)
    return latest_per_key(clean, ["tid"], ["name", "dept"], ["name", "dept"])


def latest_class_info(class_raw: DataFrame) -> DataFrame:
    """``(cno, cname, credits)`` from each course's most recently loaded line (ties: least name,
    then credits, NULLs last). Lines are first combined to one per distinct record, so that only
    those meet by course."""
    records = class_raw.groupBy("cno", "cname", "credits").agg(F.max("loaded_at").alias("loaded_at"))
    return first_per_key(records, ["cno"],
                         [("loaded_at", "desc"), ("cname", "asc_nulls_last"),
                          ("credits", "asc_nulls_last")], ["cname", "credits"])


# ---------------------------------------------------------------------------------------------
# Loads and imports

def college_raw_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the four raw tables with their declared types; ``(table_name, rows)`` as stored.

    Nothing is filtered or repaired. A stored value that does not fit its declared type fails the
    read, so the job fails instead of dropping it.
    """
    out = _out(spark, out_dir, "college_raw_load")
    stored = write_tables({f"{out}/{name}": read_table(spark, data_dir, name)
                           for name in COLLEGE_RAW_TABLES})
    return table_counts(dict(zip(COLLEGE_RAW_TABLES, stored.values())))


COLLEGE_RAW_LOAD_SQL = """
SELECT 'student_raw' AS table_name, count(*) AS rows FROM student_raw
UNION ALL SELECT 'class_raw', count(*) FROM class_raw
UNION ALL SELECT 'instructor_raw', count(*) FROM instructor_raw
UNION ALL SELECT 'teaches', count(*) FROM teaches
"""


# Columns of an enrolment file as exported for loading: the wide table without its load time.
ENROLMENT_CSV_SCHEMA = "sid string, cno string, cname string, credits bigint, grade string"


def load_enrolment_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load an enrolment CSV file (header line, declared schema) and store it as a typed table.

    A line with the wrong number of fields or a non-integer credits value fails the job; empty
    fields are NULL.
    """
    out = _out(spark, out_dir, "enrolment_csv")
    return write_table(load_csv_typed(spark, path, ENROLMENT_CSV_SCHEMA), f"{out}/class_raw")


def load_enrolment_csv_inferred(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load an enrolment CSV file by its header and the types that its values suggest, then repair these.

    Rows whose values don't fit the table's types are stored apart. Returns the stored typed rows.
    Codes that look like numbers lose leading zeros; where that matters, use ``load_enrolment_csv``.
    """
    loaded = conform_schema(load_csv_inferred(spark, path), ENROLMENT_CSV_SCHEMA)
    return loaded.store(f"{_out(spark, out_dir, 'enrolment_csv_inferred')}/class_raw").rows


def load_enrolment_csv_jagged(spark: SparkSession, path: str,
                              out_dir: str | None = None) -> DataFrame:
    """Load an enrolment CSV file without header that may have short lines.

    Missing trailing fields become NULL. Lines with more than five fields or a non-integer
    credits value are stored apart, with their raw text. Returns the stored typed rows.
    """
    out = _out(spark, out_dir, "enrolment_csv_jagged")
    return load_csv_jagged(spark, path, ENROLMENT_CSV_SCHEMA).store(f"{out}/class_raw").rows


@dataclass
class HeaderImport:
    """Table after a positional import and header removal, with row counts around the delete."""

    table: DataFrame
    rows_before: int
    rows_after: int


def import_drop_headers(spark: SparkSession, target_schema: str, raw: DataFrame, path: str,
                        header_column: str = "tid") -> HeaderImport:
    """Append ``raw`` by position to an empty table, store it, then delete header rows.

    The row counts before and after the delete are stored beside the table as ``report``.
    """
    empty = spark.createDataFrame([], target_schema)
    imported = write_table(import_by_position(empty, raw), f"{path}/imported")
    cleaned = write_table(drop_header_rows(imported, header_column), f"{path}/cleaned")
    result = HeaderImport(cleaned, imported.count(), cleaned.count())
    spark.createDataFrame([(result.rows_before, result.rows_after)],
                          "rows_before bigint, rows_after bigint").coalesce(1).write.json(f"{path}/report")
    return result


def instructor_import_drop_headers(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Import the raw instructor file into ``Instructor(tid, name, dept)`` by position, then delete
    the header line that arrived as data (tid exactly ``tid``)."""
    out = _out(spark, out_dir, "instructor_import")
    raw = read_table(spark, data_dir, "instructor_raw")
    return import_drop_headers(spark, "tid string, name string, dept string", raw, out).table


INSTRUCTOR_IMPORT_DROP_HEADERS_SQL = """
SELECT tid, name, dept FROM instructor_raw WHERE tid IS NULL OR tid <> 'tid'
"""


def teaches_import_drop_headers(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Import the raw teaching file into ``Teaches(tid, cno)`` by position, then delete the header
    line that arrived as data."""
    out = _out(spark, out_dir, "teaches_import")
    raw = read_table(spark, data_dir, "teaches")
    return import_drop_headers(spark, "tid string, cno string", raw, out).table


TEACHES_IMPORT_DROP_HEADERS_SQL = """
SELECT tid, cno FROM teaches WHERE tid IS NULL OR tid <> 'tid'
"""


# ---------------------------------------------------------------------------------------------
# Cleaning

class UnreadableRows(ValueError):
    """Cleaning met rows it cannot read and was asked to fail rather than quarantine them."""


def _fail_on_quarantine(cleaned: Checked, on_error: str) -> Checked:
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    if on_error == "fail" and not cleaned.rejects.isEmpty():
        raise UnreadableRows("rows could not be cleaned; see the quarantine rows")
    return cleaned


def standardize_dob(student_raw: DataFrame, on_error: str = "quarantine") -> Checked:
    """Rewrite free-text birth dates in three layouts as dates; quarantine unreadable ones.

    With ``on_error="fail"`` an unreadable date fails the job instead (``UnreadableRows``).
    """
    parsed = student_raw.withColumn("_dob", parse_date("dob"))
    return _fail_on_quarantine(Checked.of(
        parsed, F.col("_dob").isNotNull(),
        ["sid", "fname", "lname", F.col("_dob").alias("dob"), "status"],
        ["sid", "fname", "lname", F.col("dob").alias("raw_dob"), "status",
         F.lit("unreadable_dob").alias("reason")]), on_error)


def student_dob_standardize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean Student table with ``dob`` typed as a date; rows with an unreadable date are stored
    apart, with the raw text."""
    out = _out(spark, out_dir, "student_dob")
    return standardize_dob(read_table(spark, data_dir, "student_raw")).store(f"{out}/Student").rows


def student_dob_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows whose birth date cannot be read, with the raw text and a reason, for fixing
    at the source; together with ``student_dob_standardize`` they account for every row."""
    return standardize_dob(read_table(spark, data_dir, "student_raw")).rejects


_PARSED_DOB_SQL = """
WITH p AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
        try_strptime(split_part(dob, '-', 1) || '-' || lpad(split_part(dob, '-', 2), 2, '0') || '-'
                     || lpad(split_part(dob, '-', 3), 2, '0'), '%Y-%m-%d')
      WHEN regexp_full_match(dob, '[A-Za-z]{3}-[0-9]{1,2}-[0-9]{4}')
           AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                             lower(split_part(dob, '-', 1))) IS NOT NULL THEN
        try_strptime(split_part(dob, '-', 3) || '-' ||
                     lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep',
                                              'oct','nov','dec'], lower(split_part(dob, '-', 1)))
                               AS VARCHAR), 2, '0')
                     || '-' || lpad(split_part(dob, '-', 2), 2, '0'), '%Y-%m-%d')
      WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
        try_strptime(split_part(dob, '/', 3) || '-' || lpad(split_part(dob, '/', 1), 2, '0') || '-'
                     || lpad(split_part(dob, '/', 2), 2, '0'), '%Y-%m-%d')
    END AS d
  FROM student_raw)
"""

STUDENT_DOB_STANDARDIZE_SQL = _PARSED_DOB_SQL + """
SELECT sid, fname, lname, CAST(d AS DATE) AS dob, status FROM p WHERE d IS NOT NULL
"""

STUDENT_DOB_QUARANTINE_SQL = _PARSED_DOB_SQL + """
SELECT sid, fname, lname, dob AS raw_dob, status, 'unreadable_dob' AS reason FROM p WHERE d IS NULL
"""


def split_instructor_names(instructor_raw: DataFrame, trim: bool = False,
                           on_error: str = "quarantine") -> Checked:
    """Split ``name`` into ``fname`` and ``lname``; names that cannot split are quarantined.

    With ``on_error="fail"`` such a name fails the job instead (``UnreadableRows``).
    """
    parsed = instructor_raw.withColumn("_n", split_name("name", trim))
    return _fail_on_quarantine(Checked.of(
        parsed, F.col("_n").isNotNull(),
        ["tid", F.col("_n.fname").alias("fname"), F.col("_n.lname").alias("lname"), "dept"],
        ["tid", "name", "dept", F.lit("unsplittable_name").alias("reason")]), on_error)


def instructor_name_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean Instructor table ``(tid, fname, lname, dept)``; rows with other names are stored apart."""
    out = _out(spark, out_dir, "instructor_names")
    return split_instructor_names(read_table(spark, data_dir, "instructor_raw")).store(f"{out}/Instructor").rows


INSTRUCTOR_NAME_SPLIT_SQL = """
SELECT tid,
  CASE WHEN contains(name, ',') THEN string_split(name, ',')[2] ELSE string_split(name, ' ')[1] END AS fname,
  CASE WHEN contains(name, ',') THEN string_split(name, ',')[1] ELSE string_split(name, ' ')[2] END AS lname,
  dept
FROM instructor_raw WHERE contains(name, ',') OR contains(name, ' ')
"""


def instructor_name_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instructor rows whose name cannot be split (one word, the header text, or NULL)."""
    return split_instructor_names(read_table(spark, data_dir, "instructor_raw")).rejects


INSTRUCTOR_NAME_QUARANTINE_SQL = """
SELECT tid, name, dept, 'unsplittable_name' AS reason FROM instructor_raw
WHERE name IS NULL OR NOT (contains(name, ',') OR contains(name, ' '))
"""


def students_by_status(spark: SparkSession, data_dir: str, status: str = "CUR") -> DataFrame:
    """Student rows whose status is exactly ``status`` (no trimming or case folding)."""
    return read_table(spark, data_dir, "student_raw").where(F.col("status") == status)


STUDENTS_BY_STATUS_SQL = "SELECT * FROM student_raw WHERE status = 'CUR'"


# ---------------------------------------------------------------------------------------------
# Remodelling the enrolment table

def takes_from_class_raw(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Takes ``(sid, cno, grade)``: every enrolment line with a student id, grades NULL or not.

    Stored as a table, with a JSON-lines log of the same rows written from the stored table.
    """
    out = _out(spark, out_dir, "takes")
    stored = write_table(takes_rows(read_table(spark, data_dir, "class_raw")), f"{out}/Takes")
    write_json_lines(stored, f"{out}/takes_log")
    return stored


TAKES_FROM_CLASS_RAW_SQL = "SELECT sid, cno, grade FROM class_raw WHERE sid IS NOT NULL"


def class_from_class_raw(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class ``(cno, cname, credits)``: one row per course number, name and credits from one line.

    Uses every line, including those without a student. Also writes JSON-lines logs of each
    course's records and of the chosen rows.
    """
    out = _out(spark, out_dir, "class")
    class_raw = read_table(spark, data_dir, "class_raw").select("cno", "cname", "credits")
    stored = write_table(choose_class(class_raw), f"{out}/Class")
    write_json_lines(class_groups(class_raw), f"{out}/class_groups_log")
    write_json_lines(stored, f"{out}/class_unique_log")
    return stored


CLASS_FROM_CLASS_RAW_SQL = """
SELECT cno, cname, credits FROM (
  SELECT cno, cname, credits, row_number() OVER (
    PARTITION BY cno ORDER BY cname ASC NULLS LAST, credits ASC NULLS LAST) AS rn
  FROM class_raw) WHERE rn = 1
"""


def class_distinct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(cno, cname, credits)`` combinations, compared exactly, NULL credits as one value."""
    return read_table(spark, data_dir, "class_raw").select("cno", "cname", "credits").distinct()


CLASS_DISTINCT_TRIPLES_SQL = "SELECT DISTINCT cno, cname, credits FROM class_raw"


def class_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course numbers whose lines disagree on name or credits, with the number of variants."""
    return key_conflicts(read_table(spark, data_dir, "class_raw"), ["cno"], ["cname", "credits"])


CLASS_KEY_CONFLICTS_SQL = """
SELECT cno, count(*) AS variants
FROM (SELECT DISTINCT cno, cname, credits FROM class_raw)
GROUP BY cno HAVING count(*) > 1
"""


def takes_primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(sid, cno, copies)`` for Takes keys held by several rows or with a NULL part."""
    return audit_primary_key(takes_rows(read_table(spark, data_dir, "class_raw")), ["sid", "cno"])


TAKES_PRIMARY_KEY_AUDIT_SQL = """
SELECT sid, cno, count(*) AS copies FROM class_raw WHERE sid IS NOT NULL
GROUP BY sid, cno HAVING count(*) > 1 OR cno IS NULL
"""


def teaches_foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teaching rows whose instructor or course is unknown; ``missing`` is tid, cno or both.

    Parents are taken as stored (header lines included); NULL parts never fail.
    """
    teaches = read_table(spark, data_dir, "teaches")
    return missing_parents(teaches, {
        "tid": read_table(spark, data_dir, "instructor_raw").select("tid"),
        "cno": read_table(spark, data_dir, "class_raw").select("cno"),
    })


TEACHES_FOREIGN_KEY_AUDIT_SQL = """
SELECT tid, cno, CASE WHEN tm AND cm THEN 'both' WHEN tm THEN 'tid' ELSE 'cno' END AS missing
FROM (
  SELECT tid, cno,
    tid IS NOT NULL AND tid NOT IN (SELECT tid FROM instructor_raw WHERE tid IS NOT NULL) AS tm,
    cno IS NOT NULL AND cno NOT IN (SELECT cno FROM class_raw WHERE cno IS NOT NULL) AS cm
  FROM teaches)
WHERE tm OR cm
"""


def checked_late_enrolments(student_raw: DataFrame, class_raw: DataFrame,
                            cutoff: str = LATE_CUTOFF) -> CheckedInsert:
    """Split enrolments loaded after ``cutoff`` into accepted and rejected rows with a reason.

    Existing Takes keys and known classes come from lines loaded at or before the cut-off.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    early = class_raw.where((F.col("loaded_at") <= cut) & F.col("sid").isNotNull())
    batch = class_raw.where(F.col("loaded_at") > cut).select("sid", "cno", "grade")
    return check_batch(
        batch, ["sid", "cno"],
        parents=[("sid", student_raw.select("sid"), "no_student"),
                 ("cno", early.select("cno"), "no_class")],
        existing=early.select("sid", "cno"))


def takes_checked_insert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Insert late enrolments into Takes only where keys hold; every batch row with its verdict.

    Accepted rows are appended to a new version of Takes (existing keys plus the batch), rejected
    rows are written with their reason, and both land in one committed version.
    """
    out = _out(spark, out_dir, "takes_checked_insert")
    class_raw = read_table(spark, data_dir, "class_raw")
    checked = checked_late_enrolments(read_table(spark, data_dir, "student_raw"), class_raw, cutoff)
    verdicts = write_table(checked.checked, f"{out}/verdicts")
    existing = current_takes(class_raw.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz")))
    TableVersions(spark, f"{out}/tables").commit({
        "Takes": existing.select("sid", "cno", "grade").unionByName(verdicts.where("accepted").select("sid", "cno", "grade")),
        "Takes_rejected": verdicts.where("NOT accepted"),
    })
    return verdicts


TAKES_CHECKED_INSERT_SQL = """
WITH old AS (
  SELECT sid, cno FROM class_raw
  WHERE loaded_at <= TIMESTAMP '2021-05-31 23:59:59' AND sid IS NOT NULL),
batch AS (
  SELECT sid, cno, grade FROM class_raw WHERE loaded_at > TIMESTAMP '2021-05-31 23:59:59'),
rep AS (SELECT sid, cno, count(*) AS n FROM batch WHERE sid IS NOT NULL GROUP BY sid, cno),
v AS (
  SELECT b.sid, b.cno, b.grade,
    CASE
      WHEN b.sid IS NULL THEN 'null_key'
      WHEN NOT EXISTS (SELECT 1 FROM student_raw s WHERE s.sid = b.sid) THEN 'no_student'
      WHEN NOT EXISTS (SELECT 1 FROM old o WHERE o.cno = b.cno) THEN 'no_class'
      WHEN EXISTS (SELECT 1 FROM old o WHERE o.sid = b.sid AND o.cno = b.cno) THEN 'duplicate_key'
      WHEN (SELECT r.n FROM rep r WHERE r.sid = b.sid AND r.cno = b.cno) > 1 THEN 'repeated_in_batch'
    END AS reason
  FROM batch b)
SELECT sid, cno, grade, reason IS NULL AS accepted, reason FROM v
"""


def student_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct student id seen in enrolments, with ``found`` when a student record has it."""
    ids = read_table(spark, data_dir, "class_raw").where(F.col("sid").isNotNull()) \
        .select("sid").distinct()
    return lookup_by_key(ids, read_table(spark, data_dir, "student_raw"), "sid")


STUDENT_LOOKUP_BY_ID_SQL = """
SELECT c.sid, EXISTS (SELECT 1 FROM student_raw s WHERE s.sid = c.sid) AS found
FROM (SELECT DISTINCT sid FROM class_raw WHERE sid IS NOT NULL) c
"""


def student_upsert_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          collection_dir: str | None = None) -> DataFrame:
    """Student collection after applying every record as a whole-document write keyed by sid.

    The last write wins: greatest ``updated_at``, ties by the greatest (status, dob, lname, fname)
    with NULL lowest. With ``collection_dir`` the records are upserted into that versioned
    collection (its latest committed version, if any) and the result is committed as its next
    version; re-applying the same records leaves the collection unchanged.
    """
    columns = [f.split()[0] for f in SCHEMAS["student_raw"].split(",")]
    records = read_table(spark, data_dir, "student_raw")
    collection = TableVersions(spark, collection_dir or _out(spark, out_dir, "student_collection"))
    current = collection.latest()
    if current is None:
        merged = latest_students(records).select(*columns)
    else:
        merged = upsert_by_key(collection.read("student", current), records, ["sid"], STUDENT_ORDER)
    return collection.read("student", collection.commit({"student": merged}))


STUDENT_UPSERT_LATEST_SQL = """
SELECT sid, fname, lname, dob, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sid ORDER BY updated_at DESC NULLS LAST,
    status DESC NULLS LAST, dob DESC NULLS LAST, lname DESC NULLS LAST, fname DESC NULLS LAST) AS rn
  FROM student_raw) WHERE rn = 1
"""


# ---------------------------------------------------------------------------------------------
# Nested documents

def student_children(student_raw: DataFrame, class_raw: DataFrame) -> DataFrame:
    """Flat child rows of the student documents: ``(sid, cno, cname, credits, grade)``.

    One row per (student, course): the latest line (ties: least grade, cname, credits, NULLs
    last). Lines without a student id or for an unknown student have no parent and are left out.
    """
    # One shuffle by sid serves the per-(sid, cno) pick, the parent check and any nesting by sid;
    # a (sid, cno) key has only a few lines, so combining before it would save little.
    lines = class_raw.where(F.col("sid").isNotNull()).repartition("sid")
    picked = first_per_key(
        lines, ["sid", "cno"],
        [("loaded_at", "desc"), ("grade", "asc_nulls_last"), ("cname", "asc_nulls_last"),
         ("credits", "asc_nulls_last")], ["cname", "credits", "grade"])
    return picked.join(student_raw.select("sid").distinct(), "sid", "left_semi")


def student_document_table(student_raw: DataFrame, class_raw: DataFrame) -> DataFrame:
    """One document per student (latest version) with ``classes`` sorted by cno.

    Children are ``student_children``; a student without any gets ``[]``.
    """
    parents = latest_students(student_raw).select("sid", "fname", "lname", "dob", "status")
    return nest_children(parents, student_children(student_raw, class_raw), "sid", "sid",
                         "classes",
                         F.sort_array(F.collect_list(F.struct("cno", "cname", "credits", "grade"))))


def student_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Student document table: each student with the classes it takes and their grades."""
    out = _out(spark, out_dir, "student_documents")
    docs = student_document_table(read_table(spark, data_dir, "student_raw"),
                                  read_table(spark, data_dir, "class_raw"))
    return write_table(docs, f"{out}/student")


def instructor_children(instructor_raw: DataFrame, teaches: DataFrame,
                        class_raw: DataFrame) -> DataFrame:
    """Flat child rows of the instructor documents: ``(tid, cno, cname, credits)``.

    One row per distinct course an instructor teaches; name and credits come from the course's
    latest line, NULL when the course has no line. Teaching rows of unknown instructors (the
    header line among them) are left out.
    """
    taught = teaches.select("tid", "cno").distinct() \
        .join(instructor_parents(instructor_raw).select("tid"), "tid", "left_semi")
    return taught.join(latest_class_info(class_raw), "cno", "left") \
        .select("tid", "cno", "cname", "credits")


def instructor_document_table(instructor_raw: DataFrame, teaches: DataFrame,
                              class_raw: DataFrame) -> DataFrame:
    """One document per instructor with ``classes`` (cno, cname, credits) sorted by cno.

    Children are ``instructor_children``; instructors who teach nothing get ``[]``.
    """
    parents = instructor_parents(instructor_raw).select(
        "tid", F.col("name").alias("instructor_name"), "dept")
    children = instructor_children(instructor_raw, teaches, class_raw)
    return nest_children(parents, children, "tid", "tid", "classes",
                         F.sort_array(F.collect_list(F.struct("cno", "cname", "credits"))))


def instructor_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Instructor document table: each instructor with the classes it teaches."""
    out = _out(spark, out_dir, "instructor_documents")
    docs = instructor_document_table(read_table(spark, data_dir, "instructor_raw"),
                                     read_table(spark, data_dir, "teaches"),
                                     read_table(spark, data_dir, "class_raw"))
    return write_table(docs, f"{out}/instructor")


def _instructor_children(spark: SparkSession, data_dir: str) -> DataFrame:
    return instructor_children(read_table(spark, data_dir, "instructor_raw"),
                               read_table(spark, data_dir, "teaches"),
                               read_table(spark, data_dir, "class_raw"))


def _parent_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per class of a student or instructor, with the parent's collection and id."""
    students = student_children(read_table(spark, data_dir, "student_raw"),
                                read_table(spark, data_dir, "class_raw"))
    return students.select(F.lit("student").alias("parent_collection"),
                            F.col("sid").alias("parent_id"), "cno", "cname", "credits", "grade") \
        .unionByName(_instructor_children(spark, data_dir).select(
            F.lit("instructor").alias("parent_collection"), F.col("tid").alias("parent_id"),
            "cno", "cname", "credits", F.lit(None).cast("string").alias("grade")))


def classes_collection_group(spark: SparkSession, data_dir: str, credits: int = 3) -> DataFrame:
    """Children of every ``classes`` list, of students and instructors alike, worth ``credits``.

    The children are read from their flat form, the same rows the documents nest, so no
    per-parent array is built only to be taken apart again.
    """
    return _parent_classes(spark, data_dir).where(F.col("credits") == credits)


def college_documents_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish classes, students, instructors and the classes of both as flat tables of one version.

    Returns the last of them. A parent with any number of classes is rows, never one array.
    """
    class_raw, instructors = read_table(spark, data_dir, "class_raw"), read_table(spark, data_dir, "instructor_raw")
    versions = TableVersions(spark, _out(spark, out_dir, "college_documents"))
    version = versions.commit({
        "class": latest_class_info(class_raw), "student": latest_students(read_table(spark, data_dir, "student_raw")),
        "instructor": instructor_parents(instructors), "parent_classes": _parent_classes(spark, data_dir)})
    return versions.read("parent_classes", version)


def instructor_classes_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instructor with each class it teaches; an instructor teaching nothing gives one row
    with NULL class fields."""
    parents = instructor_parents(read_table(spark, data_dir, "instructor_raw")).select(
        "tid", F.col("name").alias("instructor_name"))
    return parents.join(_instructor_children(spark, data_dir), "tid", "left") \
        .select("tid", "instructor_name", "cno", "cname", "credits")


def instructor_class_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classes of one instructor document: the one with the most classes (ties: least tid)."""
    children = _instructor_children(spark, data_dir)
    parents = instructor_parents(read_table(spark, data_dir, "instructor_raw")).select("tid")
    sizes = parents.join(children.groupBy("tid").agg(F.count(F.lit(1)).alias("n")), "tid", "left") \
        .select("tid", F.coalesce("n", F.lit(0)).alias("n"))
    chosen = sizes.orderBy(F.desc("n"), "tid").limit(1).select("tid").scalar()
    return children.where(F.col("tid") == chosen).select("cno", "cname", "credits")


_LATEST_CLASS_SQL = """
  SELECT cno, cname, credits FROM (
    SELECT cno, cname, credits, row_number() OVER (PARTITION BY cno
      ORDER BY loaded_at DESC, cname ASC NULLS LAST, credits ASC NULLS LAST) AS rn
    FROM class_raw) WHERE rn = 1"""

_INSTRUCTOR_CHILDREN_SQL = f"""
  WITH p AS (
    SELECT tid, name AS instructor_name FROM (
      SELECT tid, name, row_number() OVER (PARTITION BY tid
        ORDER BY name DESC NULLS LAST, dept DESC NULLS LAST) AS rn
      FROM instructor_raw WHERE tid <> 'tid') WHERE rn = 1),
  c AS ({_LATEST_CLASS_SQL}),
  t AS (SELECT DISTINCT tid, cno FROM teaches)
  SELECT p.tid, p.instructor_name, t.cno, c.cname, c.credits
  FROM p LEFT JOIN t ON t.tid = p.tid LEFT JOIN c ON c.cno = t.cno"""

INSTRUCTOR_CLASSES_LISTING_SQL = _INSTRUCTOR_CHILDREN_SQL

INSTRUCTOR_CLASS_SCAN_SQL = f"""
WITH x AS ({_INSTRUCTOR_CHILDREN_SQL}),
pick AS (SELECT tid FROM x GROUP BY tid ORDER BY count(cno) DESC, tid LIMIT 1)
SELECT cno, cname, credits FROM x WHERE tid = (SELECT tid FROM pick) AND cno IS NOT NULL
"""

COLLEGE_DOCUMENTS_PUBLISH_SQL = f"""
WITH ps AS (
  SELECT sid FROM (SELECT sid, row_number() OVER (PARTITION BY sid ORDER BY updated_at DESC) AS rn
                   FROM student_raw) WHERE rn = 1),
sc AS (
  SELECT sid, cno, cname, credits, grade FROM (
    SELECT *, row_number() OVER (PARTITION BY sid, cno ORDER BY loaded_at DESC,
      grade ASC NULLS LAST, cname ASC NULLS LAST, credits ASC NULLS LAST) AS rn
    FROM class_raw WHERE sid IS NOT NULL) WHERE rn = 1),
ic AS ({_INSTRUCTOR_CHILDREN_SQL})
SELECT 'student' AS parent_collection, sc.sid AS parent_id, cno, cname, credits, grade
FROM sc JOIN ps ON ps.sid = sc.sid
UNION ALL
SELECT 'instructor', tid, cno, cname, credits, CAST(NULL AS VARCHAR)
FROM ic WHERE cno IS NOT NULL
"""

CLASSES_COLLECTION_GROUP_SQL = f"SELECT * FROM ({COLLEGE_DOCUMENTS_PUBLISH_SQL}) WHERE credits = 3"


# ---------------------------------------------------------------------------------------------
# History

def status_periods(student_raw: DataFrame) -> DataFrame:
    """Periods of equal status per student: ``sid``, ``status``, ``valid_from`` and ``valid_to``.

    A status is trimmed and upper-cased. Of several versions with one ``updated_at``, the greatest
    status counts. The current period has a NULL ``valid_to``. Versions are first combined to one per
    time, then one student's versions are read in order by one task.
    """
    versions = (student_raw.groupBy("sid", "updated_at").agg(F.max(F.upper(F.trim("status"))).alias("status")))
    in_order = Window.partitionBy("sid").orderBy("updated_at")
    before = F.lag(F.struct("status")).over(in_order)  # NULL only for the first version
    starts = (versions.withColumn("_before", before)
              .where(F.col("_before").isNull() | ~F.col("_before.status").eqNullSafe(F.col("status"))))
    return starts.select("sid", "status", F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(in_order).alias("valid_to"))


def student_status_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each student had which status, from all versions of the student records."""
    out = _out(spark, out_dir, "student_status")
    return write_table(status_periods(read_table(spark, data_dir, "student_raw")), f"{out}/student_status")


STUDENT_STATUS_HISTORY_SQL = """
WITH v AS (SELECT sid, updated_at, max(upper(trim(status, ' '))) AS status FROM student_raw GROUP BY sid, updated_at),
n AS (SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS before FROM v WINDOW w AS (PARTITION BY sid ORDER BY updated_at))
SELECT sid, status, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY sid ORDER BY updated_at) AS valid_to
FROM n WHERE rn = 1 OR before IS DISTINCT FROM status
"""


# Grade points in tenths, so that sums are exact. Other grades have none.
GRADE_TENTHS = {"A": 40, "A-": 37, "B+": 33, "B": 30, "B-": 27, "C+": 23, "C": 20, "C-": 17, "D": 10, "F": 0}


def transcripts(class_raw: DataFrame) -> DataFrame:
    """Per student the number of courses taken, credits earned and grade point average.

    The latest line of a student and course gives the grade, the latest line of a course that states
    credits gives those (0 without one). Credits are earned by grade ``CR`` or by points above 0. The
    average is weighted by credits; it is NULL if no credits count.
    """
    taken = (class_raw.where(F.col("sid").isNotNull()).groupBy("sid", "cno")
             .agg(F.max(F.struct("loaded_at", "grade")).alias("latest")).select("sid", "cno", "latest.grade"))
    worth = (class_raw.where(F.col("credits").isNotNull()).groupBy("cno", "credits")
             .agg(F.max("loaded_at").alias("loaded_at")).groupBy("cno")
             .agg(F.max(F.struct("loaded_at", "credits")).alias("latest"))
             .select(F.col("cno").alias("_cno"), "latest.credits"))
    points = F.create_map(*(F.lit(x) for pair in GRADE_TENTHS.items() for x in pair))
    graded = (taken.join(worth, F.col("cno").eqNullSafe(F.col("_cno")), "left")
              .select("sid", "grade", F.coalesce("credits", F.lit(0)).alias("credits"), points[F.col("grade")].alias("tenths")))
    counted = F.sum(F.when(F.col("tenths").isNotNull(), F.col("credits")))
    earned = F.sum(F.when((F.col("grade") == "CR") | (F.col("tenths") > 0), F.col("credits")))
    return graded.groupBy("sid").agg(
        F.count(F.lit(1)).alias("courses"), F.coalesce(earned, F.lit(0)).cast("long").alias("credits_earned"),
        (F.sum(F.col("tenths") * F.col("credits")) / F.nullif(counted * 10, F.lit(0))).cast("double").alias("gpa"))


def student_transcripts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every student's transcript totals, from the raw enrolment lines."""
    out = _out(spark, out_dir, "student_transcripts")
    return write_table(transcripts(read_table(spark, data_dir, "class_raw")), f"{out}/transcripts")


STUDENT_TRANSCRIPTS_SQL = """
WITH p(grade, points) AS (VALUES ('A', 4.0), ('A-', 3.7), ('B+', 3.3), ('B', 3.0), ('B-', 2.7), ('C+', 2.3), ('C', 2.0),
  ('C-', 1.7), ('D', 1.0), ('F', 0.0)),
t AS (SELECT sid, cno, grade FROM (SELECT *, row_number() OVER (PARTITION BY sid, cno
        ORDER BY loaded_at DESC, grade DESC NULLS LAST) AS rn FROM class_raw WHERE sid IS NOT NULL) WHERE rn = 1),
c AS (SELECT cno, credits FROM (SELECT *, row_number() OVER (PARTITION BY cno
        ORDER BY loaded_at DESC, credits DESC) AS rn FROM class_raw WHERE credits IS NOT NULL) WHERE rn = 1),
g AS (SELECT t.sid, t.grade, coalesce(c.credits, 0) AS credits, p.points
      FROM t LEFT JOIN c ON c.cno IS NOT DISTINCT FROM t.cno LEFT JOIN p ON p.grade = t.grade)
SELECT sid, count(*) AS courses,
  CAST(coalesce(sum(credits) FILTER (grade = 'CR' OR points > 0), 0) AS BIGINT) AS credits_earned,
  CAST(sum(points * credits) AS DOUBLE) / nullif(CAST(sum(credits) FILTER (points IS NOT NULL) AS DOUBLE), 0) AS gpa
FROM g GROUP BY sid
"""


# ---------------------------------------------------------------------------------------------
# Estimates

def class_enrolment_distinct_students_approx(spark: SparkSession, data_dir: str,
                                             max_relative_error: float = 0.05) -> DataFrame:
    """Per course, a sketch estimate of its distinct students (0 when it has none).

    Sketches are combined per course on the map side, so the hot course costs no more than any
    other; the sketch size is chosen so that ``max_relative_error`` is five standard errors.
    """
    return read_table(spark, data_dir, "class_raw").groupBy("cno").agg(
        approx_distinct("sid", max_relative_error).alias("students_estimate"))


# ---------------------------------------------------------------------------------------------
# Reports

def current_takes(class_raw: DataFrame) -> DataFrame:
    """Takes as it stands: one row per (sid, cno) with the grade of its latest line (ties: the
    greatest grade), lines without a student left out."""
    return latest_per_key(class_raw.where(F.col("sid").isNotNull()), ["sid", "cno"],
                          ["loaded_at", "grade"], ["grade"])


def course_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course and current grade, the number of students holding it; NULL is in progress."""
    return current_takes(read_table(spark, data_dir, "class_raw")).groupBy("cno", "grade") \
        .agg(F.count(F.lit(1)).alias("students"))


COURSE_GRADE_DISTRIBUTION_SQL = """
SELECT cno, grade, count(*) AS students FROM (
  SELECT cno, grade, row_number() OVER (PARTITION BY sid, cno
    ORDER BY loaded_at DESC, grade DESC NULLS LAST) AS rn
  FROM class_raw WHERE sid IS NOT NULL) WHERE rn = 1
GROUP BY cno, grade
"""


def instructor_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teaching load: per instructor id in the teaching table (header line left out), the distinct
    courses taught and the enrolment lines with a student in those courses.

    Lines are counted per course first, so a course with many instructors and many students is
    joined as one small row, never as instructor-student pairs.
    """
    taught = drop_header_rows(read_table(spark, data_dir, "teaches"), "tid", HEADER_TID) \
        .select("tid", "cno").distinct()
    lines = read_table(spark, data_dir, "class_raw").where(F.col("sid").isNotNull()) \
        .groupBy("cno").agg(F.count(F.lit(1)).alias("lines"))
    return taught.join(lines, "cno", "left").groupBy("tid").agg(
        F.count(F.lit(1)).alias("courses"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("enrolments"))


INSTRUCTOR_ENROLMENTS_SQL = """
WITH t AS (SELECT DISTINCT tid, cno FROM teaches WHERE tid IS NULL OR tid <> 'tid'),
l AS (SELECT cno, count(*) AS n FROM class_raw WHERE sid IS NOT NULL GROUP BY cno)
SELECT t.tid, count(*) AS courses, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS enrolments
FROM t LEFT JOIN l ON l.cno = t.cno GROUP BY t.tid
"""


# ---------------------------------------------------------------------------------------------
# The whole remodel

@dataclass
class CollegeModel:
    """Keyed college tables."""

    student: DataFrame
    klass: DataFrame
    instructor: DataFrame
    takes: DataFrame
    teaches: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"Student": self.student, "Class": self.klass, "Instructor": self.instructor,
                "Takes": self.takes, "Teaches": self.teaches}


def remodel(student_raw: DataFrame, class_raw: DataFrame, instructor_raw: DataFrame,
            teaches: DataFrame) -> CollegeModel:
    """Student, Class, Instructor, Takes and Teaches, each with a unique non-NULL key.

    Student keeps each sid's latest version (dob left as text; see ``standardize_dob``).
    Instructor keeps one row per tid with the name split where it can be (else NULL parts).
    Takes keeps one row per (sid, cno) with the grade of the latest line.
    """
    student = latest_students(student_raw).select("sid", "fname", "lname", "dob", "status")
    parents = instructor_parents(instructor_raw).withColumn("_n", split_name("name"))
    instructor = parents.select("tid", F.col("_n.fname").alias("fname"),
                                F.col("_n.lname").alias("lname"), "dept")
    takes = latest_per_key(class_raw.where(F.col("sid").isNotNull()), ["sid", "cno"],
                           ["loaded_at", "grade"], ["grade"])
    teach = drop_header_rows(teaches, "tid", HEADER_TID).select("tid", "cno").distinct()
    return CollegeModel(student, choose_class(class_raw), instructor, takes, teach)


def college_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remodel the raw college tables into five keyed tables; ``(table_name, rows, orphans)``.

    The five tables are written together under one new version. One job then counts each stored
    table's rows, primary-key violations and foreign-key orphans (Takes and Teaches rows whose sid,
    tid or cno has no parent row). Only if no key is violated is the version committed, replacing
    the previous one for readers; otherwise ``KeyViolation`` is raised and nothing becomes visible.
    """
    out = _out(spark, out_dir, "college_model")
    model = remodel(*[read_table(spark, data_dir, t) for t in
                      ("student_raw", "class_raw", "instructor_raw", "teaches")])
    versions = TableVersions(spark, out)
    version = versions.new_version_id()
    keys = {"Student": ["sid"], "Class": ["cno"], "Instructor": ["tid"],
            "Takes": ["sid", "cno"], "Teaches": ["tid", "cno"]}
    tables = model.tables()
    stored = write_tables({versions.version_path(version, n): df for n, df in tables.items()})
    stored = dict(zip(tables, stored.values()))
    parents = {
        "Takes": {"sid": stored["Student"].select("sid"), "cno": stored["Class"].select("cno")},
        "Teaches": {"tid": stored["Instructor"].select("tid"), "cno": stored["Class"].select("cno")},
    }
    parts = []
    for name, df in stored.items():
        n_orphans = (missing_parents(df, parents[name]).agg(F.count(F.lit(1))).scalar()
                     if name in parents else F.lit(0).cast("bigint"))
        # one aggregation per key gives both the row count and the key violations
        has_null = F.lit(False)
        for k in keys[name]:
            has_null = has_null | F.col(k).isNull()
        per_key = df.groupBy(*keys[name]).agg(F.count(F.lit(1)).alias("n")) \
            .withColumn("bad", (F.col("n") > 1) | has_null)
        parts.append(per_key.agg(F.sum("n").cast("bigint").alias("rows"),
                                 F.count_if("bad").alias("key_violations")).select(
            F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            n_orphans.alias("orphans"), "key_violations"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    report = write_table(report, f"{out}/report-{version}")
    broken = report.where(F.col("key_violations") > 0).select("table_name").collect()
    if broken:
        raise KeyViolation(f"primary key violated in {[r[0] for r in broken]}")
    versions.seal(version, list(stored))
    return report.select("table_name", "rows", "orphans")


COLLEGE_NORMALIZE_SQL = """
WITH student AS (SELECT DISTINCT sid FROM student_raw),
class AS (SELECT DISTINCT cno FROM class_raw),
instructor AS (SELECT DISTINCT tid FROM instructor_raw WHERE tid <> 'tid'),
takes AS (SELECT DISTINCT sid, cno FROM class_raw WHERE sid IS NOT NULL),
teach AS (SELECT DISTINCT tid, cno FROM teaches WHERE tid <> 'tid')
SELECT 'Student' AS table_name, (SELECT count(*) FROM student) AS rows, CAST(0 AS BIGINT) AS orphans
UNION ALL SELECT 'Class', (SELECT count(*) FROM class), 0
UNION ALL SELECT 'Instructor', (SELECT count(*) FROM instructor), 0
UNION ALL SELECT 'Takes', (SELECT count(*) FROM takes),
  (SELECT count(*) FROM takes t WHERE t.sid NOT IN (SELECT sid FROM student)
                                   OR t.cno NOT IN (SELECT cno FROM class))
UNION ALL SELECT 'Teaches', (SELECT count(*) FROM teach),
  (SELECT count(*) FROM teach t WHERE t.tid NOT IN (SELECT tid FROM instructor)
                                   OR t.cno NOT IN (SELECT cno FROM class))
"""


def enrolment_run_snapshot(spark: SparkSession, data_dir: str, run_id: str = "run-0001",
                           out_dir: str | None = None) -> DataFrame:
    """Run the enrolment remodel, keeping each stage's rows as JSON lines under the run's folder.

    Stages: ``takes`` (Takes rows), ``class_groups`` (each course's records) and ``class_unique``
    (the Class rows). Takes and Class are also stored as tables. An existing folder for the run
    makes the job fail, so earlier runs are left untouched. Returns ``(run_id, stage, rows)``
    counted from what was written.
    """
    out = _out(spark, out_dir, "enrolment_runs")
    class_raw = read_table(spark, data_dir, "class_raw")
    run_root = f"{out}/run_id={run_id}"
    takes, klass = write_tables({f"{run_root}/tables/Takes": takes_rows(class_raw),
                                 f"{run_root}/tables/Class": choose_class(class_raw)}).values()
    paths = write_run_snapshot({"takes": takes, "class_groups": class_groups(class_raw),
                                "class_unique": klass}, out, run_id)
    parts = [spark.read.text(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(run_id).alias("run_id"), F.lit(stage).alias("stage"), "rows")
             for stage, path in paths.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ENROLMENT_RUN_SNAPSHOT_SQL = """
SELECT 'run-0001' AS run_id, 'takes' AS stage, count(*) AS rows FROM class_raw WHERE sid IS NOT NULL
UNION ALL SELECT 'run-0001', 'class_groups', count(DISTINCT cno) FROM class_raw
UNION ALL SELECT 'run-0001', 'class_unique', count(DISTINCT cno) FROM class_raw
"""


WITHDRAWALS_PER_COURSE_SQL = """
SELECT cno, COUNT(DISTINCT sid) AS students,
       COUNT(DISTINCT CASE WHEN grade = 'W' THEN sid END) AS withdrawn
FROM class_raw GROUP BY cno
"""


def course_withdrawals_by_query(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                sql: str = WITHDRAWALS_PER_COURSE_SQL) -> DataFrame:
    """Run an analyst's query over the stored college tables and keep its result as a table.

    The text is put in brackets as a subquery, where only a reading query can stand; anything else
    is refused before it runs.
    """
    query = f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)"
    result = scan_query(spark, data_dir, query, COLLEGE_RAW_TABLES)
    return write_table(result, f"{_out(spark, out_dir, 'course_withdrawals_by_query')}/result")


def course_companions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every course the ``k`` other courses that most of its students take too.

    Each two courses of a student are counted once, before the tasks exchange anything, and then listed
    for both. A course is ranked against at most all other courses, however many students it has. Ties
    go to the least course number.
    """
    taken = read_table(spark, data_dir, "class_raw").where("sid IS NOT NULL").select("sid", "cno").distinct()
    shared = (taken.join(taken.withColumnRenamed("cno", "companion"), "sid").where("cno < companion")
              .groupBy("cno", "companion").agg(F.count("*").alias("students")))
    both = F.explode(F.array(F.struct("cno", "companion"),
                             F.struct(F.col("companion").alias("cno"), F.col("cno").alias("companion"))))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("students")).alias("order"), "companion")))
    return (shared.select(both.alias("pair"), "students").select("pair.*", "students")
            .groupBy("cno").agg(F.slice(ordered, 1, k).alias("first")).select("cno", F.posexplode("first").alias("place", "one"))
            .select("cno", (F.col("place") + 1).cast("long").alias("rank"), "one.companion", (-F.col("one.order")).alias("students")))


COURSE_COMPANIONS_SQL = """
WITH t AS (SELECT DISTINCT sid, cno FROM class_raw WHERE sid IS NOT NULL),
p AS (SELECT a.cno, b.cno AS companion, count(*) AS students FROM t a JOIN t b ON a.sid = b.sid AND a.cno <> b.cno GROUP BY ALL)
SELECT cno, row_number() OVER (PARTITION BY cno ORDER BY students DESC, companion) AS rank, companion, students
FROM p QUALIFY rank <= 5
"""
