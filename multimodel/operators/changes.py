"""Row changes on immutable tables: each returns the new table state and the affected-row count.

Nothing is changed in place. The new state is a DataFrame that the caller writes to a new location
(see ``sources.TableVersions``); the count is a lazy one-row DataFrame. ``Change.store`` writes the new
state and counts the changed rows in the same pass over the source. Conditions are evaluated on the
old values, and a NULL condition never matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from multimodel.functions.predicates import is_true
from multimodel.operators.relational import latest_per_key
from multimodel.sources.sinks import write_table

_HIT = "_changed"


@dataclass
class Change:
    """New table state and a one-row DataFrame ``affected`` holding the number of rows changed.

    ``watched`` gives the same table from a source whose changed rows an ``Observation`` counts.
    """

    table: DataFrame
    affected: DataFrame
    watched: Callable[[Observation], DataFrame]

    def affected_count(self) -> int:
        return self.affected.first()[0]

    def store(self, path: str, count_path: str) -> DataFrame:
        """Write the new table and then the count, as a JSON record; returns the stored table.

        The rows are counted while they are written, so the source is read once.
        """
        seen = Observation()
        stored = write_table(self.watched(seen), path)
        count = F.lit(seen.get["affected"]).cast("long").alias("affected")
        stored.sparkSession.range(1).select(count).write.json(count_path)
        return stored


def _count(df: DataFrame, name: str = "affected") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _changed(df: DataFrame, hit: Column, build: Callable[[DataFrame, Column], DataFrame]) -> Change:
    """The change that ``build`` makes to the rows of ``df`` where ``hit`` is true."""
    def watched(seen: Observation) -> DataFrame:
        marked = df.withColumn(_HIT, hit).observe(seen, F.count_if(F.col(_HIT)).alias("affected"))
        return build(marked, F.col(_HIT)).drop(_HIT)
    return Change(build(df, hit), _count(df.where(hit)), watched)


def insert_rows(target: DataFrame, rows: DataFrame, add_fields: bool = False) -> Change:
    """Append rows bound by column name; fields the rows omit become NULL.

    Fields that the target lacks raise an error, or become new columns with ``add_fields``.
    """
    unknown = [c for c in rows.columns if c not in target.columns]
    if unknown and not add_fields:
        raise ValueError(f"the target has no field {', '.join(unknown)}")
    target = target.withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in unknown})

    def with_rows(new: DataFrame) -> DataFrame:
        aligned = new.unionByName(target.limit(0), allowMissingColumns=True) \
            .select(*[F.col(f"`{c}`").cast(target.schema[c].dataType).alias(c) for c in target.columns])
        return target.unionByName(aligned)

    return Change(with_rows(rows), _count(rows),
                  lambda seen: with_rows(rows.observe(seen, F.count(F.lit(1)).alias("affected"))))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> Change:
    """``UPDATE df SET col = expr WHERE cond``: one pass, every expression sees the old values."""
    return _changed(df, is_true(cond), lambda rows, hit: rows.withColumns(
        {c: F.when(hit, expr).otherwise(F.col(c)) for c, expr in assignments.items()}))


def set_fields(df: DataFrame, cond: Column, values: dict[str, Column],
               upsert_fields: dict[str, object] | None = None) -> Change:
    """Set or add fields on matching rows and keep the rest; a new field is NULL elsewhere.

    ``upsert_fields`` turns on upsert: when no row matches, one document is inserted holding these
    equality fields together with the set fields (other fields NULL). The insert is decided inside
    the plan, so the driver never looks at the data.
    """
    def with_fields(rows: DataFrame, hit: Column) -> DataFrame:
        new = rows.withColumns({
            c: F.when(hit, v).otherwise(F.col(f"`{c}`") if c in df.columns else F.lit(None).cast(
                df.select(v.alias("_t")).schema["_t"].dataType))
            for c, v in values.items()}).drop(_HIT)
        if upsert_fields is None:
            return new
        no_match = df.where(is_true(cond)).limit(1).agg(F.count(F.lit(1))).scalar() == 0
        row = {**{c: F.lit(v) for c, v in upsert_fields.items()}, **values}
        seed = df.sparkSession.range(1).select(*[
            (row[c] if c in row else F.lit(None)).cast(new.schema[c].dataType).alias(c)
            for c in new.columns]).where(no_match)
        return new.unionByName(seed)

    return _changed(df, is_true(cond), with_fields)


def delete_where(df: DataFrame, cond: Column) -> Change:
    """Remove every row where ``cond`` is true; rows where it is NULL stay."""
    return _changed(df, is_true(cond), lambda rows, hit: rows.where(~hit))


def replace_first(df: DataFrame, cond: Column, replacement: dict[str, Column],
                  id_column: str = "_id") -> Change:
    """Replace the matching row with the least id by a new document that keeps only the id.

    Fields absent from ``replacement`` become NULL. The target id is a one-row scalar subquery,
    so the table is rewritten in a single pass with no join.
    """
    target = df.where(is_true(cond)).agg(F.min(id_column)).scalar()
    return _changed(df, is_true(F.col(id_column) == target), lambda rows, hit: rows.select(*[
        F.col(c) if c == id_column else
        F.when(hit, replacement[c] if c in replacement else F.lit(None)).otherwise(F.col(c))
        .cast(df.schema[c].dataType).alias(c)
        for c in df.columns]))


def upsert_by_key(target: DataFrame, changes: DataFrame, key: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Whole-row writes keyed by ``key``; the greatest ``order`` (the write time first) wins.

    Applying the same changes twice gives the same table.
    """
    both = target.unionByName(changes.select(*target.columns))
    return latest_per_key(both, key, order, [c for c in target.columns if c not in key]) \
        .select(*target.columns)


@dataclass
class CascadeDelete:
    """New state of each table and a DataFrame ``(table_name, deleted)``."""

    tables: dict[str, DataFrame]
    deleted: DataFrame


def delete_cascade(tables: dict[str, tuple[DataFrame, str]], ids: DataFrame) -> CascadeDelete:
    """Remove every row, in each table, whose key column holds one of ``ids``.

    ``tables`` maps a table name to ``(table, key column)``; ``ids`` has one column of ids. All
    tables are cut by anti joins against the same id set, so no row refers to a removed id.
    """
    id_col = ids.columns[0]
    keys = ids.select(F.col(id_col).alias("_del_id")).distinct()
    new_tables, counts = {}, None
    for name, (df, column) in tables.items():
        cond = F.col(column) == F.col("_del_id")
        new_tables[name] = df.join(keys, cond, "left_anti")
        n = df.join(keys, cond, "left_semi").agg(F.count(F.lit(1)).alias("deleted")) \
            .select(F.lit(name).alias("table_name"), "deleted")
        counts = n if counts is None else counts.unionByName(n)
    return CascadeDelete(new_tables, counts)
