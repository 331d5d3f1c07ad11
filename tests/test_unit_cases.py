"""Operators on small rows built here, covering the awkward inputs one at a time.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from multimodel.functions import array_all, array_any, array_none, parse_date, split_name, tokens
from multimodel.operators.changes import (delete_where, insert_rows, replace_first, set_fields,
                                          update_where, upsert_by_key)
from multimodel.operators.integrity import (audit_foreign_key, audit_primary_key, check_batch,
                                            conform_schema, drop_header_rows, key_conflicts)
from multimodel.operators.nested import (collection_group, nest_children, sorted_structs,
                                         unnest_children)
from multimodel.operators.relational import first_per_key, latest_per_key, top_k
from multimodel.operators.words import occurrence_lists, token_rows, word_counts
from multimodel.plans.college import choose_class, standardize_dob, takes_rows
from multimodel.sources.files import load_csv_jagged

# made-up log of a water mill: a word three times in one line, and an empty line
LINES = ["the miller stopped the wheel and cleaned the sluice", "", "wheel runs again since noon"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(x,) for x in LINES], "line string")


def test_scale_column(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 6)], "x long")
    assert [r[0] for r in df.select(F.col("x") * 10).collect()] == [10, 20, 30, 40, 50]


def test_tokens_per_line(lines):
    assert [len(r[0]) for r in lines.select(tokens("line")).collect()] == [9, 0, 5]


def test_word_count_and_groups(lines):
    counts = {r["word"]: r["count"] for r in word_counts(lines, "line").collect()}
    assert counts == {"the": 3, "wheel": 2} | dict.fromkeys(
        ["miller", "stopped", "and", "cleaned", "sluice", "runs", "again", "since", "noon"], 1)
    ones = {r["word"]: list(r["ones"]) for r in occurrence_lists(lines, "line").collect()}
    assert ones["the"] == [1, 1, 1] and ones["noon"] == [1]


def test_tokens_follow_python_split(spark):
    texts = ["a\u00a0b\u2003c\x1cd\x1fe\u3000f", "  lead and trail  ", "", "tab\there\nnew",
             "x\u200by", "mixed\u2028line\u2029para\x85nel"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [list(r[0]) for r in df.select(tokens("t")).collect()]
    assert got == [t.split() for t in texts]


@pytest.mark.parametrize("name,expected", [
    ("Doe,Jane", ("Jane", "Doe")), ("Jane Doe", ("Jane", "Doe")), ("Doe, Jane", (" Jane", "Doe")),
    ("Doe,Jane,Jr", ("Jane", "Doe")), ("Mary Ann Lee", ("Mary", "Ann")),
    ("Jane  Doe", ("Jane", "")), ("Cher", None), (None, None), ("name", None),
])
def test_split_name(spark, name, expected):
    row = spark.createDataFrame([(name,)], "n string").select(split_name("n").alias("s")).first()
    assert (None if row["s"] is None else (row["s"]["fname"], row["s"]["lname"])) == expected


def test_split_name_trim(spark):
    row = spark.createDataFrame([("Doe, Jane",)], "n string").select(split_name("n", True)).first()
    assert tuple(row[0]) == ("Jane", "Doe")


@pytest.mark.parametrize("text,expected", [
    ("1999-05-10", dt.date(1999, 5, 10)), ("May-10-1999", dt.date(1999, 5, 10)),
    ("05/10/1999", dt.date(1999, 5, 10)), ("5/1/1999", dt.date(1999, 5, 1)),
    ("may-10-1999", dt.date(1999, 5, 10)), ("MAY-1-1999", dt.date(1999, 5, 1)),
    ("1999-5-1", dt.date(1999, 5, 1)), ("2000-02-29", dt.date(2000, 2, 29)),
    ("Ma-10-1999", None), ("June-10-1999", None), ("Sept-10-1999", None), ("10-05-1999", None),
    ("02/30/1999", None), ("5/1/99", None), ("19990510", None), (None, None), ("", None),
    (" 1999-05-10", None), ("1999-02-29", None), ("99-05-10", None),
])
def test_parse_date(spark, text, expected):
    row = spark.createDataFrame([(text,)], "d string").select(parse_date("d")).first()
    assert row[0] == expected


def test_dob_quarantine_keeps_raw_text(spark):
    df = spark.createDataFrame([("s1", "A", "B", "Ma-10-1999", "CUR"), ("s2", "C", "D", "5/1/1999", "CUR")],
                               "sid string, fname string, lname string, dob string, status string")
    cleaned = standardize_dob(df)
    assert [r["sid"] for r in cleaned.rows.collect()] == ["s2"]
    assert [(r["sid"], r["raw_dob"]) for r in cleaned.rejects.collect()] == [("s1", "Ma-10-1999")]


ENROLMENTS = [("s1", "alg", "Algebra", 3, "A"), ("s2", "alg", "Algebra I", 3, None),
              (None, "bot", "Botany", 4, None)]
ENROLMENT_SCHEMA = "sid string, cno string, cname string, credits long, grade string"


def test_enrolment_remodel(spark):
    df = spark.createDataFrame(ENROLMENTS, ENROLMENT_SCHEMA)
    assert sorted(map(tuple, takes_rows(df).collect())) == [("s1", "alg", "A"), ("s2", "alg", None)]
    assert sorted(map(tuple, choose_class(df).collect())) == [("alg", "Algebra", 3), ("bot", "Botany", 4)]
    assert [r["cno"] for r in key_conflicts(df, ["cno"], ["cname", "credits"]).collect()] == ["alg"]


def test_first_and_latest_per_key_null_placement(spark):
    df = spark.createDataFrame(
        [("k", None, 1, "a"), ("k", "x", 2, "b"), ("k", "x", None, "c"), ("j", None, None, "d")],
        "k string, s string, n long, tag string")
    first = {r["k"]: r["tag"] for r in first_per_key(
        df, ["k"], [("s", "asc_nulls_last"), ("n", "asc_nulls_last")], ["tag"]).collect()}
    assert first == {"k": "b", "j": "d"}
    latest = {r["k"]: r["tag"] for r in latest_per_key(df, ["k"], ["s", "n"], ["tag"]).collect()}
    assert latest == {"k": "b", "j": "d"}


@pytest.mark.parametrize("arr,any_,all_,none_", [
    (["x", "y", "z"], True, True, False), (["x"], True, False, False),
    (["z"], False, False, True), (["z", None], False, False, True), ([], False, False, True),
    (None, False, False, True),
])
def test_array_predicates(spark, arr, any_, all_, none_):
    df = spark.createDataFrame([(arr,)], "a array<string>")
    row = df.select(array_any("a", ["x", "y"]), array_all("a", ["x", "y"]),
                    array_none("a", ["x", "y"]), array_all("a", [])).first()
    assert tuple(row) == (any_, all_, none_, False)


def test_jagged_csv(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('1,x,y\n2,x\n3,"x,y"\n4,x,y,z\nbad,x,y\n5,"a ""q"" b",\n')
    loaded = load_csv_jagged(spark, str(path), "a int, b string, c string")
    assert sorted(map(tuple, loaded.rows.collect()), key=lambda r: r[0]) == [
        (1, "x", "y"), (2, "x", None), (3, "x,y", None), (5, 'a "q" b', None)]
    assert sorted((r["raw"], r["reason"]) for r in loaded.rejects.collect()) == [
        ("4,x,y,z", "too_many_fields"), ("bad,x,y", "bad_value")]


@pytest.mark.parametrize("line_breaks", [None, True])
def test_jagged_csv_with_line_breaks(spark, tmp_path, line_breaks):
    """Made-up records, in two files with headers; every record is one row or one reject."""
    head = "a,b,c\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(head + '1,"Intro\nto data",3\n2,"a ""q""\r\n\n b"\n3,"x\ny",4,"more\nfields"\n')
    (tmp_path / "in" / "2.csv").write_text(head + '4,"",5\n5,,\n6,"bad\nnumber",six\n7, plain ,8\n')
    loaded = load_csv_jagged(spark, str(tmp_path / "in"), "a int, b string, c int", header=True, line_breaks=line_breaks)
    assert sorted(map(tuple, loaded.rows.collect())) == [
        (1, "Intro\nto data", 3), (2, 'a "q"\r\n\n b', None), (4, "", 5), (5, None, None), (7, " plain ", 8)]
    assert sorted((r["raw"], r["reason"]) for r in loaded.rejects.collect()) == [
        ('3,"x\ny",4,"more\nfields"', "too_many_fields"), ('6,"bad\nnumber",six', "bad_value")]


def test_jagged_csv_without_header_keeps_records_whole(spark, tmp_path):
    (tmp_path / "in.csv").write_text('s1,c1,"Intro\nto data",3,A\ns2,c1,Plain,3\n')
    loaded = load_csv_jagged(spark, str(tmp_path / "in.csv"), "sid string, cno string, cname string, credits long, grade string")
    assert sorted(map(tuple, loaded.rows.collect())) == [("s1", "c1", "Intro\nto data", 3, "A"), ("s2", "c1", "Plain", 3, None)]
    assert loaded.rejects.isEmpty()


def test_pages_of_a_parent_with_most_children(spark, monkeypatch):
    from multimodel.operators import nested
    monkeypatch.setattr(nested, "SLICE_CHILDREN", 500)
    children = spark.range(9000).selectExpr("if(id % 3 > 0, 'big', concat('p', id % 100)) AS parent", "id % 50 AS value")
    paged = nested.number_pages(children, "parent", 20)
    assert_rows = Counter(map(tuple, paged.select("parent", "value").collect()))
    assert assert_rows == Counter(map(tuple, children.collect()))
    for r in paged.groupBy("parent", "page").count().groupBy("parent").agg(
            F.max("count").alias("most"), F.max("page").alias("last"), F.count("*").alias("pages"), F.sum("count").alias("n")).collect():
        assert r["most"] <= 20 and r["last"] == r["pages"] <= 1 + r["n"] / 10


def test_key_audits(spark):
    child = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2)], "k string, v long")
    parent = spark.createDataFrame([("a",)], "k string")
    assert sorted(map(tuple, audit_primary_key(child, ["k", "v"]).collect()),
                  key=str) == [("a", 1, 2), ("b", None, 1), (None, 2, 1)]
    assert [tuple(r) for r in audit_foreign_key(child, parent, ["k"]).collect()] == [("b", None)]
    headers = spark.createDataFrame([("tid",), ("t1",), (None,), ("TID",)], "tid string")
    assert sorted(map(str, (r[0] for r in drop_header_rows(headers, "tid").collect()))) == \
        ["None", "TID", "t1"]


def test_check_batch_reasons(spark):
    batch = spark.createDataFrame([(None, "c1"), ("s9", "c1"), ("s1", "c9"), ("s1", "c1"),
                                   ("s2", "c1"), ("s2", "c1"), ("s3", "c1")],
                                  "sid string, cno string")
    students = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "sid string")
    classes = spark.createDataFrame([("c1",)], "cno string")
    existing = spark.createDataFrame([("s1", "c1")], "sid string, cno string")
    checked = check_batch(batch, ["sid", "cno"], [("sid", students, "no_student"),
                                                  ("cno", classes, "no_class")], existing)
    got = Counter((r["sid"], r["cno"], r["reason"], r["accepted"]) for r in checked.checked.collect())
    assert got == Counter([(None, "c1", "null_key", False), ("s9", "c1", "no_student", False),
                           ("s1", "c9", "no_class", False), ("s1", "c1", "duplicate_key", False),
                           ("s2", "c1", "repeated_in_batch", False),
                           ("s2", "c1", "repeated_in_batch", False), ("s3", "c1", None, True)])


def test_conform_schema(spark):
    df = spark.createDataFrame([("1", "x", "extra"), ("two", "y", "extra")],
                               "num string, label string, junk string")
    out = conform_schema(df, "n bigint, label string, missing double", rename={"num": "n"})
    assert [tuple(r) for r in out.rows.collect()] == [(1, "x", None)]
    assert [list(r["failed"]) for r in out.rejects.collect()] == [["n"]]


def test_changes_evaluate_old_values(spark):
    df = spark.createDataFrame([("a", 4.0), ("b", 0.0), ("c", None)], "id string, price double")
    change = update_where(df, F.col("price") > 0, {"price": F.col("price") / 2})
    assert sorted(map(tuple, change.table.collect()), key=str) == [("a", 2.0), ("b", 0.0), ("c", None)]
    assert change.affected_count() == 1
    deleted = delete_where(df, F.col("price") > 0)
    assert deleted.affected_count() == 1 and deleted.table.count() == 2
    added = set_fields(df, F.col("id") == "b", {"note": F.lit("n")})
    assert {r["id"]: r["note"] for r in added.table.collect()} == {"a": None, "b": "n", "c": None}


def test_insert_replace_upsert(spark):
    docs = spark.createDataFrame([("1", "Ann", "US"), ("2", "Ann", "FR"), ("3", "Bob", "US")],
                                 "_id string, name string, nat string")
    inserted = insert_rows(docs, spark.createDataFrame([("4", "Cy")], "_id string, name string"))
    assert {r["_id"]: r["nat"] for r in inserted.table.collect()}["4"] is None
    replaced = replace_first(docs, F.col("name") == "Ann", {"name": F.lit("Ann")})
    rows = {r["_id"]: (r["name"], r["nat"]) for r in replaced.table.collect()}
    assert rows == {"1": ("Ann", None), "2": ("Ann", "FR"), "3": ("Bob", "US")}
    target = spark.createDataFrame([("k", 1, "old")], "k string, t long, v string")
    changes = spark.createDataFrame([("k", 2, "new"), ("k", 0, "older"), ("j", 1, "j")],
                                    "k string, t long, v string")
    once = upsert_by_key(target, changes, ["k"], ["t"])
    twice = upsert_by_key(once, changes, ["k"], ["t"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == \
        [("j", 1, "j"), ("k", 2, "new")]


def test_nesting_round_trip(spark):
    parents = spark.createDataFrame([("p1",), ("p2",)], "pid string")
    children = spark.createDataFrame([("p1", "b", None), ("p1", "a", 1), ("p9", "z", 2)],
                                     "pid string, name string, n long")
    docs = nest_children(parents, children, "pid", "pid", "kids",
                         sorted_structs(["name", "n"], [("name", "asc_nulls_last")]))
    got = {r["pid"]: [tuple(k) for k in r["kids"]] for r in docs.collect()}
    assert got == {"p1": [("a", 1), ("b", None)], "p2": []}
    flat = unnest_children(docs, "kids", ["pid"])
    assert sorted(map(tuple, flat.collect()), key=str) == \
        [("p1", "a", 1), ("p1", "b", None), ("p2", None, None)]
    group = collection_group({"x": (docs, "pid")}, "kids", F.col("n") == 1)
    assert [tuple(r) for r in group.collect()] == [("x", "p1", "a", 1)]


def test_top_k_orders(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", None), ("d", 5)], "id string, v long")
    assert [r["id"] for r in top_k(df, [F.col("v").desc_nulls_last(), F.asc("id")], 3).collect()] \
        == ["d", "a", "b"]


def test_set_fields_upsert(spark):
    docs = spark.createDataFrame([("1", "Ann", "US")], "_id string, name string, nat string")
    hit = set_fields(docs, F.col("name") == "Ann", {"city": F.lit("Oslo")}, upsert_fields={"name": "Ann"})
    assert hit.table.count() == 1 and hit.affected_count() == 1
    miss = set_fields(docs, F.col("name") == "Bo", {"city": F.lit("Oslo")}, upsert_fields={"name": "Bo"})
    assert sorted((r["name"], r["city"]) for r in miss.table.collect()) == [("Ann", None), ("Bo", "Oslo")]
    assert miss.affected_count() == 0


def test_document_projections_and_records(spark):
    from multimodel.operators.relational import (exclude_fields, group_collect, include_fields,
                                                 key_records)
    docs = spark.createDataFrame([("1", "Ann", "x", 3)], "_id string, name string, `Wiki QID` string, n long")
    assert include_fields(docs, ["name", "missing"]).columns == ["_id", "name"]
    assert exclude_fields(docs, ["Wiki QID", "n"]).columns == ["_id", "name"]
    assert key_records(docs, "_id", ["name", "n"]).first()["record"]["n"] == 3
    vals = spark.createDataFrame([("k", 2), ("k", None), ("k", 2)], "k string, v long")
    assert list(group_collect(vals, "k", "v").first()["values"]) == [None, 2, 2]


def test_csv_inferred_and_positional_import(spark, tmp_path):
    from multimodel.operators.integrity import drop_header_rows
    from multimodel.sources.files import import_csv_by_position, load_csv_inferred
    path = tmp_path / "t.csv"
    path.write_text("tid,name\nt1,Ann\nt2,Bo\n")
    inferred = load_csv_inferred(spark, str(path))
    assert inferred.columns == ["tid", "name"] and inferred.count() == 2
    target = spark.createDataFrame([], "id string, label string")
    imported = import_csv_by_position(spark, str(path), target)
    assert imported.count() == 3
    assert drop_header_rows(imported, "id", "tid").count() == 2


def test_scan_query_and_select_nodes(spark, odd):
    from multimodel.operators.graph import select_nodes
    from multimodel.sources.tables import read_table, scan_query
    n = scan_query(spark, odd, "SELECT count(*) FROM apps WHERE rating > 4", ["apps"]).first()[0]
    assert n == read_table(spark, odd, "apps").where("rating > 4").count()
    nodes = read_table(spark, odd, "movie_nodes")
    movies = select_nodes(nodes, "Movie", F.col("released") >= 2000)
    assert movies.where(~F.array_contains("labels", "Movie") | (F.col("released") < 2000)).count() == 0


def test_cleaning_can_fail_instead_of_quarantine(spark):
    from multimodel.plans.college import UnreadableRows, split_instructor_names
    df = spark.createDataFrame([("t1", "Cher", "Art")], "tid string, name string, dept string")
    assert split_instructor_names(df).rejects.count() == 1
    with pytest.raises(UnreadableRows):
        split_instructor_names(df, on_error="fail")


# Characters Python's str.split() treats as white space, plus a few that it does not.
WHITE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
         "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
OTHER = "ab,.-\u00c9\u200b\ufeffz9"


def test_tokens_match_python_split_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=300, database=None, derandomize=True)
    @given(st.text(alphabet=WHITE + OTHER, max_size=30))
    def collect(t):
        texts.append(t)

    collect()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: list(r["w"]) for r in df.select("i", tokens("t").alias("w")).collect()}
    assert all(got[i] == t.split() for i, t in enumerate(texts))


def _python_dob(text):
    """Plain-Python reading of the three birth-date layouts, for comparison."""
    import re
    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    if text is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
            y, m, d = (int(x) for x in text.split("-"))
        elif re.fullmatch(r"[A-Za-z]{3}-[0-9]{1,2}-[0-9]{4}", text):
            mon, d, y = text.split("-")
            if mon.lower() not in months:
                return None
            m, d, y = months.index(mon.lower()) + 1, int(d), int(y)
        elif re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
            m, d, y = (int(x) for x in text.split("/"))
        else:
            return None
        return dt.date(y, m, d)
    except ValueError:
        return None


def test_dates_match_python_reading_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []
    day = st.integers(0, 32).map(str) | st.integers(0, 9).map(lambda n: f"0{n}")
    month = st.integers(0, 13).map(str) | st.integers(0, 9).map(lambda n: f"0{n}")
    year = st.integers(1000, 2100).map(str) | st.integers(0, 99).map(str)
    name = st.sampled_from(["Jan", "feb", "MAR", "Sept", "Ma", "June", "may", "Dec", "xyz"])
    shapes = (st.tuples(year, month, day).map(lambda p: "-".join(p))
              | st.tuples(name, day, year).map(lambda p: "-".join(p))
              | st.tuples(month, day, year).map(lambda p: "/".join(p))
              | st.text(alphabet="0123456789-/ aJ", max_size=12))

    @settings(max_examples=400, database=None, derandomize=True)
    @given(shapes)
    def collect(t):
        texts.append(t)

    collect()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_date("t").alias("d")).collect()}
    wrong = [(t, got[i], _python_dob(t)) for i, t in enumerate(texts) if got[i] != _python_dob(t)]
    assert not wrong, wrong[:5]


def test_versions_are_visible_only_once_committed(spark, tmp_path):
    from multimodel.sources.sinks import TableVersions
    versions = TableVersions(spark, str(tmp_path / "v"))
    assert versions.latest() is None
    first = versions.commit({"t": spark.createDataFrame([(1,)], "x int")})
    # a second version whose tables are written but whose commit record is not
    pending = versions.new_version_id()
    spark.createDataFrame([(2,)], "x int").write.parquet(versions.version_path(pending, "t"))
    assert versions.latest() == first
    assert [r["x"] for r in versions.read("t").collect()] == [1]
    versions.seal(pending, ["t"])
    assert versions.latest() == pending
    assert [r["x"] for r in versions.read("t").collect()] == [2]


def test_run_snapshot_keeps_earlier_runs(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from multimodel.sources.sinks import write_run_snapshot
    rows = spark.createDataFrame([("a", 1)], "k string, n int")
    paths = write_run_snapshot({"stage": rows}, str(tmp_path), "run-1")
    with pytest.raises(AnalysisException):
        write_run_snapshot({"stage": rows}, str(tmp_path), "run-1")
    assert spark.read.json(paths["stage"]).count() == 1


def test_array_predicates_on_generated_arrays(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    arrays = []

    @settings(max_examples=300, database=None, derandomize=True)
    @given(st.none() | st.lists(st.none() | st.sampled_from(["x", "y", "z", "w"]), max_size=5))
    def collect(a):
        arrays.append(a)

    collect()
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<string>")
    rows = df.select("i", array_any("a", ["x", "y"]).alias("any_"),
                     array_all("a", ["x", "y"]).alias("all_"),
                     array_none("a", ["x", "y"]).alias("none_")).collect()
    for r in rows:
        held = set(arrays[r["i"]] or [])
        assert r["any_"] == bool(held & {"x", "y"})
        assert r["all_"] == ({"x", "y"} <= held)
        assert r["none_"] == (not r["any_"])


def test_insert_rows_refuses_or_adds_unknown_fields(spark):
    docs = spark.createDataFrame([("1", "Ann")], "_id string, name string")
    rows = spark.createDataFrame([("2", "Bo", 7)], "_id string, name string, age long")
    with pytest.raises(ValueError, match="age"):
        insert_rows(docs, rows)
    grown = {tuple(r) for r in insert_rows(docs, rows, add_fields=True).table.collect()}
    assert grown == {("1", "Ann", None), ("2", "Bo", 7)}


def test_csv_lines_with_odd_quotes(spark, tmp_path):
    long_value = "a,\"\"b" * 20_000  # one quoted value of 120,000 characters
    lines = ['1,5" a,6" b,y', f'2,"{long_value}",x', '3,"",x', "4,,x", "5,x", "z,x,x"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    load = load_csv_jagged(spark, str(tmp_path / "in.csv"), "id int, a string, b string")
    rows = {r["id"]: (r["a"], r["b"]) for r in load.rows.collect()}
    assert rows == {2: (long_value.replace('""', '"'), "x"), 3: ("", "x"), 4: (None, "x"), 5: ("x", None)}
    assert {(r["raw"][0], r["reason"]) for r in load.rejects.collect()} == {
        ("1", "too_many_fields"), ("z", "bad_value")}


def test_typed_csv_refuses_a_reordered_header_and_malformed_lines(spark, tmp_path):
    from multimodel.sources.files import load_csv_typed
    for name, text in {"order": "b,a\n1,2\n", "short": "a,b\n1\n", "long": "a,b\n1,2,3\n", "kind": "a,b\nx,2\n"}.items():
        (tmp_path / name).write_text(text)
        with pytest.raises(Exception):
            load_csv_typed(spark, str(tmp_path / name), "a int, b int").collect()


def test_clustering_spreads_a_frequent_value(spark, tmp_path):
    from multimodel.operators.integrity import cluster_by_column
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, 5.0).otherwise(F.col("id") % 40 / 10).alias("rating"), "id")
    laid_out = cluster_by_column(rows, "rating", str(tmp_path / "t"), 4, then="id")
    files = laid_out.where("rating = 5").select(F.input_file_name().alias("f")).distinct().count()
    assert files >= 3 and laid_out.count() == 4000


def test_checked_rows_are_stored_in_one_pass(spark, tmp_path):
    from multimodel.sources.sinks import Checked
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    df = spark.range(100).mapInArrow(count, "id long")
    stored = Checked.of(df, F.col("id") % 10 > 0, ["id"], ["id", F.lit("ten").alias("reason")]).store(str(tmp_path / "a"))
    assert seen.value == 100 and stored.rows.count() == 90
    assert sorted(map(tuple, stored.rejects.collect())) == [(i, "ten") for i in range(0, 100, 10)]
    none = Checked.of(df.limit(0), F.lit(True), ["id"], ["id"]).store(str(tmp_path / "b"))
    assert none.rows.isEmpty() and none.rejects.columns == ["id"]


def test_stored_changes_count_rows_in_the_same_pass(spark, tmp_path):
    rows = spark.createDataFrame([("1", 4), ("2", None), ("3", 9)], "_id string, v long")
    rows.write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    changes = {
        "update": (update_where(rows, F.col("v") > 4, {"v": F.lit(0)}), 1, [4, None, 0]),
        "delete": (delete_where(rows, F.col("v") > 0), 2, [None]),
        "replace": (replace_first(rows, F.col("v") > 0, {"v": F.lit(7)}), 1, [7, None, 9]),
        "insert": (insert_rows(rows, rows.where("v = 9")), 1, [4, None, 9, 9]),
        "miss": (set_fields(rows, F.col("v") == 5, {"v": F.lit(6)}, upsert_fields={"_id": "4"}), 0, [4, None, 9, 6]),
    }
    for name, (change, count, left) in changes.items():
        stored = change.store(f"{tmp_path}/{name}", f"{tmp_path}/{name}-count")
        assert stored.columns == ["_id", "v"]
        assert [r["v"] for r in stored.orderBy("_id").collect()] == left
        assert spark.read.json(f"{tmp_path}/{name}-count").first()["affected"] == count == change.affected_count()


def test_layout_by_two_columns_skips_files_for_either(spark, tmp_path):
    from multimodel.operators.integrity import cluster_by_columns

    rows = spark.range(20_000).select("id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("x"),
                                      F.when(F.col("id") % 10 > 0, F.rand(3)).alias("y"))
    rows = rows.union(spark.range(5_000).select("id", F.lit(500).cast("long"), F.lit(0.5)))
    laid_out = cluster_by_columns(rows, ["x", "y"], str(tmp_path / "t"), 32)
    assert laid_out.exceptAll(rows).count() == 0 and laid_out.count() == 25_000
    files = laid_out.groupBy(F.input_file_name().alias("file")).agg(
        *(f(c).alias(f"{c}{f.__name__}") for c in "xy" for f in (F.min, F.max)), F.count("*").alias("n")).collect()
    assert len(files) == 32 and max(f["n"] for f in files) < 2_500
    assert sum(f["xmin"] <= 110 and f["xmax"] >= 100 for f in files) <= 12
    assert sum(f["ymin"] <= 0.81 and f["ymax"] >= 0.8 for f in files if f["ymin"] is not None) <= 12


def test_artwork_dates(spark):
    from multimodel.plans.museum import standardize_artwork_dates

    readable = {"1999": (1999, 1999, False), " c. 1950 ": (1950, 1950, True), "7/1931": (1931, 1931, False),
                "1999-03": (1999, 2003, False), "1962\u20131965": (1962, 1965, False), "(1960s)": (1960, 1969, False),
                "c. 1999-99": (1999, 1999, True)}
    others = ["13/1931", "1965-1962", "(1965s)", "n.d.", "", None, "1999\n", "c. c. 1999", "19999"]
    dates = spark.createDataFrame([(d, d) for d in [*readable, *others]], "_id string, Date string")
    checked = standardize_artwork_dates(dates)
    assert {r[0]: tuple(r[1:]) for r in checked.rows.collect()} == readable
    assert {r["raw_date"] for r in checked.rejects.collect()} == set(others)
