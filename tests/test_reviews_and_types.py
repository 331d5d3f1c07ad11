"""Stars learned from review texts, and column types found in CSV files. All values are made up for the tests."""

from __future__ import annotations

from multimodel.plans import reviews
from multimodel.sources.files import load_csv_discovered


def test_stars_are_better_than_the_median(spark, data_root, out_dir):
    found = reviews.review_rating_model(spark, f"{data_root}/sf0.1", out_dir)
    assert found.where("predicted IS NULL OR predicted < 1 OR predicted > 5").isEmpty()
    report = spark.read.parquet(f"{out_dir}/report").first()
    assert report["mean_difference"] <= 0.8 * report["mean_difference_of_median"]


def test_types_come_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'whole,decimal,text,none,big,"odd.name"\n'
        '1,2,007,,9223372036854775807,"line\nbreak, ""quoted"""\n'
        ',.5,x,,9223372036854775808,""\n'
        '-3,1.0E7, 7,,1,\n', encoding="utf-8")
    rows, report = load_csv_discovered(spark, str(tmp_path / "a.csv"))
    assert [tuple(r) for r in report.collect()] == [
        ("whole", "bigint", 2), ("decimal", "double", 3), ("text", "string", 3), ("none", "string", 0),
        ("big", "double", 3), ("odd.name", "string", 2)]
    assert [tuple(r) for r in rows.select("whole", "decimal", "text", "`odd.name`").collect()] == [
        (1, 2.0, "007", 'line\nbreak, "quoted"'), (None, 0.5, "x", ""), (-3, 1e7, " 7", None)]
