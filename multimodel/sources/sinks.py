"""Writers: typed tables, JSON-lines logs, per-run snapshots and multi-table versions.

Parquet files cannot be changed in place, and overwriting a folder that a plan is still reading
destroys it. So every change is written to a new folder, and a set of tables becomes visible only
when its commit record is written after all of its tables.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.util import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the stored table read back.

    Reading back cuts the lineage: later steps scan the written files instead of recomputing.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: dict[str, DataFrame], mode: str = "errorifexists",
                 max_parallel: int = 4) -> dict[str, DataFrame]:
    """Write several independent tables (path to DataFrame) as concurrent Spark jobs.

    Each write is its own job submitted from a driver thread, so the scheduler can run the tasks
    of small tables side by side instead of one table after another. Returns the stored tables
    read back, by path, in the given order.
    """
    def write(item: tuple[str, DataFrame]) -> None:
        path, df = item
        df.write.mode(mode).parquet(path)

    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        list(pool.map(inheritable_thread_target(spark)(write), tables.items()))
    return {path: df.sparkSession.read.parquet(path) for path, df in tables.items()}


@dataclass
class Checked:
    """Every row of a source after a check: whether it ``passed``, and what it then holds.

    Rows that passed have a struct in ``accepted``, the others one in ``rejected``.
    """

    verdicts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, passed: Column, accepted: list, rejected: list) -> Checked:
        """Judge ``df`` by ``passed`` (NULL fails); the lists name the columns of each outcome."""
        judged = df.withColumn("_passed", F.coalesce(passed, F.lit(False)))
        ok = F.col("_passed")
        return cls(judged.select(ok.alias("passed"), F.when(ok, F.struct(*accepted)).alias("accepted"),
                                 F.when(~ok, F.struct(*rejected)).alias("rejected")))

    @property
    def rows(self) -> DataFrame:
        return self.verdicts.where(F.col("passed")).select("accepted.*")

    @property
    def rejects(self) -> DataFrame:
        return self.verdicts.where(~F.col("passed")).select("rejected.*")

    def store(self, path: str) -> Checked:
        """Write both outcomes in one pass over the source, each to a folder of its own, and read them back."""
        self.verdicts.write.mode("errorifexists").partitionBy("passed").parquet(path)
        # An outcome without rows leaves no file that would tell its columns.
        return Checked(self.verdicts.sparkSession.read.schema(self.verdicts.schema).parquet(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row, the text form of a log (NULL fields are left out)."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode(mode).text(path)


def write_run_snapshot(stages: dict[str, DataFrame], root: str, run_id: str) -> dict[str, str]:
    """Write each stage's rows as JSON lines under ``root/run_id=<id>/<stage>``.

    A folder that already exists makes the write fail, so earlier runs are never touched.
    """
    paths = {}
    for stage, df in stages.items():
        path = f"{root.rstrip('/')}/run_id={run_id}/{stage}"
        write_json_lines(df, path)
        paths[stage] = path
    return paths


class TableVersions:
    """A folder holding versions of a set of tables; readers only see committed versions.

    Layout: ``root/v=<version>/<table>/`` for data and ``root/_commits/`` for one JSON record per
    committed version. A version whose commit record is missing (a failed or interrupted job) is
    ignored, so a multi-table change is visible completely or not at all.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_version_id() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def version_path(self, version: str, table: str) -> str:
        return f"{self.root}/v={version}/{table}"

    def committed(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version string, tables array<string>").json(
                f"{self.root}/_commits")
        except AnalysisException:
            return None

    def latest(self, before: str | None = None) -> str | None:
        """The newest committed version, optionally only among those older than ``before``."""
        commits = self.committed()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        row = commits.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def is_committed(self, version: str) -> bool:
        commits = self.committed()
        return commits is not None and commits.where(F.col("version") == version).limit(1).count() > 0

    def read(self, table: str, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(version, table))

    def commit(self, tables: dict[str, DataFrame], version: str | None = None,
               mode: str = "errorifexists") -> str:
        """Write every table of one version, then its commit record; return the version id."""
        version = version or self.new_version_id()
        write_tables({self.version_path(version, name): df for name, df in tables.items()}, mode)
        return self.seal(version, list(tables))

    def seal(self, version: str, tables: list[str]) -> str:
        """Commit a version whose tables were already written under ``version_path``."""
        record = self.spark.createDataFrame([(version, sorted(tables))],
                                            "version string, tables array<string>")
        record.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        return version
