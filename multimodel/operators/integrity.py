"""Key audits and checked inserts: what a database checks when a key is declared, as Spark jobs.

Parquet tables enforce no keys, so these jobs report violations (or refuse a batch) instead.
Every check is an aggregation or a semi/anti join; none collects rows to the driver, and the
driver only ever sees one "how many violations" number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from multimodel.functions.predicates import any_of, is_true
from multimodel.session import new_location
from multimodel.sources.sinks import Checked, write_table


class KeyViolation(ValueError):
    """A batch was refused because it would break a key."""


def audit_primary_key(df: DataFrame, key: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Key values held by more than one row, or with a NULL part, with their row count."""
    key = list(key)
    has_null = any_of([F.col(k).isNull() for k in key])
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_col))
            .where((F.col(count_col) > 1) | has_null))


def assert_primary_key(df: DataFrame, key: Sequence[str], table: str = "table") -> None:
    """Raise ``KeyViolation`` if ``key`` is not unique and non-NULL in ``df``."""
    bad = audit_primary_key(df, key).limit(1).count()
    if bad:
        raise KeyViolation(f"{table}: key ({', '.join(key)}) is not unique and non-NULL")


def audit_foreign_key(child: DataFrame, parent: DataFrame, child_key: Sequence[str],
                      parent_key: Sequence[str] | None = None) -> DataFrame:
    """Child rows (repeats kept) whose non-NULL key has no parent. A NULL part never fails."""
    child_key = list(child_key)
    parent_key = list(parent_key or child_key)
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_key, child_key)]).distinct()
    complete = child.where(~any_of([F.col(c).isNull() for c in child_key]))
    return complete.join(parents, child_key, "left_anti")


def missing_parents(child: DataFrame, parents: dict[str, DataFrame], flag_col: str = "missing",
                    both_label: str = "both") -> DataFrame:
    """Child rows whose non-NULL key column is absent from its parent's key set, labelled.

    ``parents`` maps a child column to a one-column DataFrame of parent keys. The label is the
    failing column name, or ``both_label`` when more than one fails.
    """
    out = child
    flags = []
    for column, keys in parents.items():
        flag = f"_has_{column}"
        present = keys.select(F.col(keys.columns[0]).alias(column)).distinct() \
            .withColumn(flag, F.lit(True))
        out = out.join(present, column, "left")
        flags.append((column, F.col(column).isNotNull() & F.col(flag).isNull()))
    n_missing = sum(F.when(cond, 1).otherwise(0) for _, cond in flags)
    label = F.when(n_missing > 1, F.lit(both_label))
    for column, cond in flags:
        label = label.when(cond, F.lit(column))
    return (out.withColumn(flag_col, label).where(F.col(flag_col).isNotNull())
            .select(*child.columns, flag_col))


def key_conflicts(df: DataFrame, key: Sequence[str], attributes: Sequence[str],
                  count_col: str = "variants") -> DataFrame:
    """Keys whose rows disagree on ``attributes``, with the number of distinct variants.

    NULL counts as a value of its own. Distinct variants are found first, combined per partition,
    so a hot key adds only its few variants to the shuffle.
    """
    key = list(key)
    variants = df.select(*key, *attributes).distinct()
    return variants.groupBy(*key).agg(F.count(F.lit(1)).alias(count_col)) \
        .where(F.col(count_col) > 1)


def drop_header_rows(df: DataFrame, column: str, header_value: str | None = None) -> DataFrame:
    """Remove rows whose ``column`` equals the header text (by default the column's own name)."""
    header_value = column if header_value is None else header_value
    return df.where(~is_true(F.col(column) == F.lit(header_value)))


@dataclass
class CheckedInsert:
    """A batch split by key checks: every row with ``accepted`` and the first failing ``reason``."""

    checked: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.checked.where("accepted")

    @property
    def rejected(self) -> DataFrame:
        return self.checked.where("NOT accepted")


def check_batch(batch: DataFrame, key: Sequence[str],
                parents: Sequence[tuple[str, DataFrame, str]] = (),
                existing: DataFrame | None = None, null_reason: str = "null_key",
                duplicate_reason: str = "duplicate_key",
                repeated_reason: str = "repeated_in_batch") -> CheckedInsert:
    """Check a batch against keys before inserting it.

    Reasons, first applicable wins: a NULL key part; for each ``(column, parent_keys, reason)`` a
    value missing from the parent keys; the key already in ``existing``; the key repeated in the
    batch. Keys are compared exactly. Parent key sets are deduplicated before their joins. The
    batch's own keys are counted and stored first: Spark then knows how few they are, and cuts
    ``existing`` down to them where it lies, so that a small batch moves only the rows it meets.
    """
    key = list(key)
    checks: list[tuple[Column, str]] = [(any_of([F.col(k).isNull() for k in key]), null_reason)]
    out = batch
    for i, (column, parent_keys, reason) in enumerate(parents):
        flag = f"_parent{i}"
        present = parent_keys.select(F.col(parent_keys.columns[0]).alias(column)).distinct() \
            .withColumn(flag, F.lit(True))
        out = out.join(present, column, "left")
        checks.append((F.col(flag).isNull(), reason))
    complete = batch.where(~any_of([F.col(k).isNull() for k in key]))
    facts = write_table(complete.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")),
                        new_location(batch.sparkSession, "batch-keys"))
    if existing is not None:
        met = existing.select(*key).join(facts.select(*key), key, "left_semi").distinct()
        facts = facts.join(met.withColumn("_existing", F.lit(True)), key, "left")
    out = out.join(facts, key, "left")
    if existing is not None:
        checks.append((is_true(F.col("_existing")), duplicate_reason))
    checks.append((F.col("_copies") > 1, repeated_reason))
    reason = None
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    checked = out.select(*batch.columns, reason.alias("reason")) \
        .withColumn("accepted", F.col("reason").isNull())
    return CheckedInsert(checked.select(*batch.columns, "accepted", "reason"))


def assert_insertable(batch: DataFrame, key: Sequence[str], target: DataFrame | None = None) -> None:
    """Refuse a batch whose key repeats inside it or already exists in ``target``."""
    key = list(key)
    if audit_primary_key(batch, key).limit(1).count():
        raise KeyViolation(f"batch repeats or lacks key ({', '.join(key)})")
    if target is not None and batch.select(*key).join(target.select(*key), key, "left_semi") \
            .limit(1).count():
        raise KeyViolation(f"batch key ({', '.join(key)}) already exists in the target")


def cluster_by_column(df: DataFrame, column: str, path: str, files: int | None = None,
                      then: str | None = None) -> DataFrame:
    """Rewrite a table range-partitioned and sorted by ``column``, and by ``then`` within its values.

    With ``then``, rows of one frequent value are spread over several files.

    Each output file then covers a narrow range of ``column``, so Parquet min/max statistics let a
    filter on it skip most files and row groups. Contents are unchanged; NULLs sort first.
    """
    parts = [files] if files else []
    order = [F.col(c).asc_nulls_first() for c in (column, then) if c]
    laid_out = df.repartitionByRange(*parts, *order).sortWithinPartitions(*order)
    laid_out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cluster_by_columns(df: DataFrame, columns: list[str], path: str, files: int | None = None) -> DataFrame:
    """Rewrite a table so that a range filter on any of ``columns`` (numbers or times) skips most files.

    Each column's values are numbered by 256 ranges of about equally many rows. The bits of these
    numbers are interleaved, and the table is range-partitioned and sorted by the result, so that a
    file covers a narrow range of every column. Contents are unchanged; NULLs lie with the least
    values, and many equal rows are spread over several files.
    """
    bits = 8
    # Cuts in the order of a search tree: the middle one first, then those of both halves.
    places = [(2 * i + 1) / 2 ** (level + 1) for level in range(bits) for i in range(2**level)]
    found = df.agg(*(F.percentile_approx(c, places, 10_000).alias(f"c{k}") for k, c in enumerate(columns))).first()

    def number(column: str, cuts: list | None) -> Column:
        if cuts is None:  # no value at all
            return F.lit(0)
        tree = F.array(*map(F.lit, cuts))
        node = F.aggregate(F.sequence(F.lit(1), F.lit(bits)), F.lit(1), lambda at, _: 2 * at + F.coalesce(
            F.col(column) > F.element_at(tree, at), F.lit(False)).cast("int"))
        return node - 2**bits

    numbers = [f"_range_{k}" for k in range(len(columns))]
    cell = sum((F.shiftleft(F.shiftright(n, bit).bitwiseAND(1).cast("long"), bit * len(columns) + k)
                for k, n in enumerate(numbers) for bit in range(bits)), F.lit(0).cast("long"))
    numbered = df.withColumns({n: number(c, found[k]) for k, (n, c) in enumerate(zip(numbers, columns))})
    order = ["_cell", "_spread"]
    (numbered.withColumns({"_cell": cell, "_spread": F.xxhash64(*df.columns)})
     .repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order)
     .select(*df.columns).write.mode("errorifexists").parquet(path))
    return df.sparkSession.read.parquet(path)


def conform_schema(df: DataFrame, schema: str, rename: dict[str, str] | None = None) -> Checked:
    """Rename, cast and NULL-fill ``df`` to a target schema (a DDL string).

    Columns missing from ``df`` become NULL; extra columns are dropped. Values are cast with
    ``try_cast``, and a row is rejected when a non-NULL value does not fit its target type; its
    ``failed`` column lists the offending columns. This also repairs a table whose types were
    inferred badly (for instance numbers read as text).
    """
    from pyspark.sql import types as T

    target = T._parse_datatype_string(schema)
    renamed = df
    for old, new in (rename or {}).items():
        renamed = renamed.withColumnRenamed(old, new)
    present = set(renamed.columns)
    cast_cols, failed = [], []
    for field in target.fields:
        if field.name in present:
            src = F.col(f"`{field.name}`")
            cast = src.try_cast(field.dataType)
            failed.append(F.when(src.isNotNull() & cast.isNull(), F.lit(field.name)))
        else:
            cast = F.lit(None).cast(field.dataType)
        cast_cols.append(cast.alias(field.name))
    checked = renamed.select(*cast_cols, F.array_compact(F.array(*failed)).alias("failed")) \
        if failed else renamed.select(*cast_cols, F.array().cast("array<string>").alias("failed"))
    return Checked.of(checked, F.size("failed") == 0, target.names, checked.columns)
