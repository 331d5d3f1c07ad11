"""College jobs against their DuckDB statements, plus the properties the statements cannot state."""

from __future__ import annotations

import pytest
from oracle import assert_same, duckdb_rows
from pyspark.sql import functions as F

from multimodel.plans import college as c

ORACLE_CASES = [
    (c.course_grade_distribution, c.COURSE_GRADE_DISTRIBUTION_SQL, False),
    (c.course_companions, c.COURSE_COMPANIONS_SQL, False),
    (c.instructor_enrolments, c.INSTRUCTOR_ENROLMENTS_SQL, False),
    (c.college_raw_load, c.COLLEGE_RAW_LOAD_SQL, True),
    (c.instructor_import_drop_headers, c.INSTRUCTOR_IMPORT_DROP_HEADERS_SQL, True),
    (c.teaches_import_drop_headers, c.TEACHES_IMPORT_DROP_HEADERS_SQL, True),
    (c.student_dob_standardize, c.STUDENT_DOB_STANDARDIZE_SQL, True),
    (c.instructor_name_split, c.INSTRUCTOR_NAME_SPLIT_SQL, True),
    (c.student_dob_quarantine, c.STUDENT_DOB_QUARANTINE_SQL, False),
    (c.instructor_name_quarantine, c.INSTRUCTOR_NAME_QUARANTINE_SQL, False),
    (c.students_by_status, c.STUDENTS_BY_STATUS_SQL, False),
    (c.takes_from_class_raw, c.TAKES_FROM_CLASS_RAW_SQL, True),
    (c.class_from_class_raw, c.CLASS_FROM_CLASS_RAW_SQL, True),
    (c.class_distinct_triples, c.CLASS_DISTINCT_TRIPLES_SQL, False),
    (c.class_key_conflicts, c.CLASS_KEY_CONFLICTS_SQL, False),
    (c.takes_primary_key_audit, c.TAKES_PRIMARY_KEY_AUDIT_SQL, False),
    (c.teaches_foreign_key_audit, c.TEACHES_FOREIGN_KEY_AUDIT_SQL, False),
    (c.takes_checked_insert, c.TAKES_CHECKED_INSERT_SQL, True),
    (c.student_lookup_by_id, c.STUDENT_LOOKUP_BY_ID_SQL, False),
    (c.student_upsert_latest, c.STUDENT_UPSERT_LATEST_SQL, True),
    (c.instructor_classes_listing, c.INSTRUCTOR_CLASSES_LISTING_SQL, False),
    (c.instructor_class_scan, c.INSTRUCTOR_CLASS_SCAN_SQL, False),
    (c.classes_collection_group, c.CLASSES_COLLECTION_GROUP_SQL, False),
    (c.student_status_history, c.STUDENT_STATUS_HISTORY_SQL, True),
    (c.student_transcripts, c.STUDENT_TRANSCRIPTS_SQL, True),
    (c.college_documents_publish, c.COLLEGE_DOCUMENTS_PUBLISH_SQL, True),
    (c.college_normalize, c.COLLEGE_NORMALIZE_SQL, True),
    (c.enrolment_run_snapshot, c.ENROLMENT_RUN_SNAPSHOT_SQL, True),
]


@pytest.mark.parametrize("job,sql,writes", ORACLE_CASES, ids=[j.__name__ for j, _, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tmp_path, job, sql, writes, folder):
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir, out_dir=str(tmp_path / "out")) if writes else job(spark, data_dir)
    assert_same(df, data_dir, sql)


def test_class_rows_come_from_one_line(spark, odd, tmp_path):
    klass = c.class_from_class_raw(spark, odd, out_dir=str(tmp_path / "o"))
    raw = spark.read.parquet(f"{odd}/class_raw.parquet").select("cno", "cname", "credits")
    assert klass.count() == raw.select("cno").distinct().count()
    assert klass.exceptAll(raw.distinct()).count() == 0


def test_student_documents_children(spark, odd, tmp_path):
    docs = c.student_documents(spark, odd, out_dir=str(tmp_path / "o"))
    flat = docs.select("sid", F.inline("classes"))
    _, expected = duckdb_rows(odd, """
        SELECT sid, cno, cname, credits, grade FROM (
          SELECT *, row_number() OVER (PARTITION BY sid, cno ORDER BY loaded_at DESC,
            grade ASC NULLS LAST, cname ASC NULLS LAST, credits ASC NULLS LAST) AS rn
          FROM class_raw WHERE sid IN (SELECT sid FROM student_raw)) WHERE rn = 1""")
    from oracle import spark_rows
    assert spark_rows(flat) == expected
    assert docs.count() == spark.read.parquet(f"{odd}/student_raw.parquet").select("sid") \
        .distinct().count()
    ordered = docs.where(F.col("classes") != F.array_sort("classes")).count()
    assert ordered == 0


def test_instructor_documents_keep_childless(spark, odd, tmp_path):
    docs = c.instructor_documents(spark, odd, out_dir=str(tmp_path / "o"))
    assert docs.where(F.col("tid") == "tid").count() == 0
    listing = c.instructor_classes_listing(spark, odd)
    assert listing.select("tid").distinct().count() == docs.count()


def test_distinct_students_estimate_within_bound(spark, odd):
    est = c.class_enrolment_distinct_students_approx(spark, odd)
    _, exact = duckdb_rows(odd, "SELECT cno, count(DISTINCT sid) FROM class_raw GROUP BY cno")
    exact = dict(exact.keys())
    got = {r["cno"]: r["students_estimate"] for r in est.collect()}
    assert set(got) == set(exact)
    for cno, n in exact.items():
        assert abs(got[cno] - n) <= 0.05 * n, (cno, got[cno], n)


def test_upsert_into_collection_is_idempotent(spark, odd, tmp_path):
    collection = str(tmp_path / "students")
    first = c.student_upsert_latest(spark, odd, collection_dir=collection)
    again = c.student_upsert_latest(spark, odd, collection_dir=collection)
    from oracle import spark_rows
    assert spark_rows(first) == spark_rows(again)
    assert_same(again, odd, c.STUDENT_UPSERT_LATEST_SQL)


def test_checked_insert_writes_one_row_per_key(spark, odd, out_dir):
    from multimodel.plans import college
    from multimodel.sources.sinks import TableVersions
    college.takes_checked_insert(spark, odd, out_dir=out_dir)
    takes = TableVersions(spark, f"{out_dir}/tables").read("Takes")
    assert takes.count() > 0
    assert takes.groupBy("sid", "cno").count().where("count > 1").isEmpty()


def test_query_job_runs_reading_queries_only(spark, odd, out_dir):
    from multimodel.plans import college
    assert_same(college.course_withdrawals_by_query(spark, odd, out_dir=out_dir), odd,
                college.WITHDRAWALS_PER_COURSE_SQL)
    with pytest.raises(Exception):
        college.course_withdrawals_by_query(spark, odd, out_dir=out_dir + "2", sql="DROP VIEW class_raw")
    assert spark.catalog.tableExists("class_raw")


def test_documents_hold_the_fields_of_their_parents(spark, odd, tmp_path):
    students = c.student_documents(spark, odd, out_dir=str(tmp_path / "s")).drop("classes")
    assert_same(students, odd, f"SELECT {', '.join(students.columns)} FROM ({c.STUDENT_UPSERT_LATEST_SQL})")
    instructors = c.instructor_documents(spark, odd, out_dir=str(tmp_path / "i")).drop("classes")
    assert_same(instructors, odd, """
        SELECT tid, name AS instructor_name, dept FROM (
          SELECT *, row_number() OVER (PARTITION BY tid ORDER BY name DESC NULLS LAST, dept DESC NULLS LAST) AS rn
          FROM instructor_raw WHERE tid <> 'tid') WHERE rn = 1""")


def test_inferred_types_are_repaired(spark, tmp_path):
    # made-up enrolment lines; credits are read as decimals, grades as whole numbers
    (tmp_path / "in.csv").write_text("sid,cno,cname,credits,grade\na1,C1,Art,3.0,1\na2,C2,\"Law, old\",4.0,\n")
    rows = c.load_enrolment_csv_inferred(spark, str(tmp_path / "in.csv"), out_dir=str(tmp_path / "o"))
    assert sorted(map(tuple, rows.collect())) == [("a1", "C1", "Art", 3, "1"), ("a2", "C2", "Law, old", 4, None)]


def test_status_periods(spark):
    rows = [("s1", " cur", 1), ("s1", "CUR", 2), ("s1", None, 3), ("s1", None, 4), ("s1", "CUR", 5), ("s1", "ABC", 5),
            ("s2", None, 7), ("s2", "GRAD", 8), ("s2", "GRAD", 8)]
    found = c.status_periods(spark.createDataFrame(rows, "sid string, status string, updated_at int"))
    assert sorted((r["sid"], r["valid_from"], r["status"], r["valid_to"]) for r in found.collect()) == [
        ("s1", 1, "CUR", 3), ("s1", 3, None, 5), ("s1", 5, "CUR", None), ("s2", 7, None, 8), ("s2", 8, "GRAD", None)]


def test_transcripts(spark):
    rows = [("s1", "a", 3, "B", 1), ("s1", "a", 3, "A", 2), ("s1", "a", 3, "A", 2), ("s1", "b", None, "F", 1),
            ("s2", "b", 1, "CR", 0), ("s2", "c", None, "A", 1), (None, "a", 9, "F", 0), ("s3", "a", 3, "F", 1)]
    found = c.transcripts(spark.createDataFrame(rows, "sid string, cno string, credits long, grade string, loaded_at int"))
    assert sorted(tuple(r) for r in found.collect()) == [("s1", 2, 3, 3.0), ("s2", 2, 1, None), ("s3", 1, 0, 0.0)]
