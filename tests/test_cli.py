"""The command-line runner lists every job and runs one over a folder of tables."""

from __future__ import annotations

import contextlib
import io

from multimodel.__main__ import jobs, main


def test_list_names_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["list"])
    listed = {line.split(":")[0] for line in out.getvalue().splitlines()}
    assert listed == set(jobs())
    assert {"class_from_class_raw", "person_shortest_path", "takes_streaming_ingest"} <= listed


def test_run_writes_the_result(spark, odd, tmp_path):
    target = str(tmp_path / "counts")
    main(["run", "artist_gender_counts", odd, "--out", target])
    row = spark.read.parquet(target).first()
    assert row["artists"] == spark.read.parquet(f"{odd}/artists.parquet").count()
