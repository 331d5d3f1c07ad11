"""CSV and JSON loaders with declared schemas.

- ``load_csv_typed``: strict load; a line with the wrong field count or a value that does not fit
  its type fails the job (``FAILFAST``). Spark only notices while it reads the columns, so the
  caller must write or otherwise consume every column.
- ``load_csv_jagged``: lenient load that accepts short records (missing trailing fields become NULL)
  and quarantines long ones and those whose values do not fit, keeping the raw text. Quoted values may
  contain line breaks.
- ``load_csv_discovered``: no schema at all; names come from the header and types from all values.
- ``load_json_array``: one row per object of JSON array files.
- ``import_by_position``: append rows to a table by column position, as a database import does.

Quoting follows RFC 4180: a quoted value doubles its inner quotes. An empty field is NULL, and a
quoted empty one is an empty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from multimodel.sources.sinks import Checked

CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "sep": ",",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# A quoted CSV value, with doubled quotes inside; used to count fields without splitting on the
# commas that quoted values contain. A quote opens a value only at the start of a field. Nothing
# is tried twice, so that values of any length can be read.
QUOTED_VALUE = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

_RAW = "_record_as_written"


def _as_struct(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, str):
        return T._parse_datatype_string(schema)
    return schema


def load_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV taking column names from the header and inferring types from the data.

    Inference reads the data an extra time and can guess wrong (numbers kept as text when one
    value is odd); use ``load_csv_typed`` for production loads, or repair the result with
    ``operators.integrity.conform_schema``.
    """
    return (spark.read.options(**CSV_OPTIONS).option("header", header)
            .option("inferSchema", True).csv(path))


def load_csv_discovered(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with a header, choosing each column's type from all of its values.

    A column is ``bigint`` if every value is a whole number of 64 bits, ``double`` if every one is a
    decimal number, and else ``string``, also without any value. Texts stay as they are. Returns the rows,
    and a row per column: ``column_name``, ``column_type`` and ``filled``, the number of values.
    """
    text = (spark.read.options(**CSV_OPTIONS).option("header", True)
            .option("multiLine", _open_quotes(spark.read.text(path))).csv(path))
    quoted = {name: F.col(f"`{name.replace('`', '``')}`") for name in text.columns}

    def all_match(value: Column, pattern: str, dtype: str) -> Column:
        fits = value.rlike(pattern) & value.try_cast(dtype).isNotNull()
        return F.coalesce(F.bool_and(F.when(value.isNotNull(), fits)), F.lit(False))

    found = text.agg(*(F.struct(F.count(c), all_match(c, WHOLE_NUMBER, "bigint"), all_match(c, DECIMAL_NUMBER, "double"))
                       for c in quoted.values())).first()
    types = ["bigint" if whole else "double" if decimal else "string" for _, whole, decimal in found]
    report = spark.createDataFrame([(name, dtype, one[0]) for name, dtype, one in zip(quoted, types, found)],
                                   "column_name string, column_type string, filled bigint")
    return text.select(*(c.cast(dtype).alias(name) for (name, c), dtype in zip(quoted.items(), types))), report


def load_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   header: bool = True) -> DataFrame:
    """Read CSV with a declared schema and fail on any malformed line, or on a header that names
    other columns or another order."""
    return (spark.read.schema(_as_struct(schema)).options(**CSV_OPTIONS)
            .option("header", header).option("enforceSchema", not header)
            .option("mode", "FAILFAST").csv(path))


def _open_quotes(lines: DataFrame) -> bool:
    """Whether a line has an odd number of quotes, so that a record may go on in the next."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not lines.where(quotes % 2 == 1).isEmpty()


def load_csv_jagged(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False,
                    line_breaks: bool | None = None) -> Checked:
    """Accept records with up to as many fields as the schema; pad missing trailing fields with NULL.

    Each record is parsed by Spark's CSV parser into text fields, which are then cast with
    ``try_cast``. A record is rejected with reason ``too_many_fields`` when it has more fields than
    the schema, or ``bad_value`` when a non-empty field does not fit its type. Rejects keep the whole
    record in ``raw``: as it was written, or, for a bad value in files with a header or line breaks,
    written anew with quotes only where they are needed. With ``header``, each file's first record
    is skipped.

    ``line_breaks`` says whether quoted values may contain line breaks; by default the files are
    searched for a line that leaves a quote open. Only files without such records can be cut into
    parts for several tasks. Others are read by a task each, a record at a time.
    """
    target = _as_struct(schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in target.fields])
    lines = spark.read.text(path).where(F.col("value") != "")
    if line_breaks is None:
        line_breaks = _open_quotes(lines)
    if line_breaks or header:
        # Spark keeps the text of every record whose number of fields differs from the schema's.
        parsed = (spark.read.schema(T.StructType([*text_schema, T.StructField(_RAW, T.StringType())]))
                  .options(**CSV_OPTIONS).option("header", header).option("multiLine", line_breaks)
                  .option("columnNameOfCorruptRecord", _RAW).csv(path)
                  .select(F.col(_RAW).alias("raw"), F.struct(*(f"`{c}`" for c in text_schema.names)).alias("t")))
    else:
        parsed = lines.select(
            F.col("value").alias("raw"),
            F.from_csv("value", text_schema.simpleString(), {**CSV_OPTIONS, "mode": "PERMISSIVE"}).alias("t"))
    n_fields = F.size(F.split(F.regexp_replace("raw", QUOTED_VALUE, "$1q"), ",", -1))
    parsed = parsed.select("t", F.coalesce(F.when(F.col("raw").isNotNull(), n_fields), F.lit(len(target))).alias("n_fields"),
                           F.coalesce(F.regexp_replace("raw", r"\r?\n$", ""), _written(text_schema)).alias("raw"))
    typed = [F.col(f"t.{f.name}").try_cast(f.dataType).alias(f.name) for f in target.fields]
    misfit = [F.col(f"t.{f.name}").isNotNull() & F.col(f"t.{f.name}").try_cast(f.dataType).isNull()
              for f in target.fields if not isinstance(f.dataType, T.StringType)]
    any_misfit = reduce(lambda a, b: a | b, misfit, F.lit(False))
    reason = (F.when(F.col("n_fields") > len(target.fields), F.lit("too_many_fields"))
              .when(any_misfit, F.lit("bad_value")))
    judged = parsed.withColumn("reason", reason)
    return Checked.of(judged, F.col("reason").isNull(), typed, ["raw", "n_fields", "reason"])


def _written(schema: T.StructType) -> Column:
    """The fields of ``t`` as a CSV record, with quotes where they are needed."""
    def field(name: str) -> Column:
        value = F.col(f"t.{name}")
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(value.isNull(), "").when(value.rlike('[,"\\r\\n]') | (value == ""), quoted).otherwise(value)
    return F.concat_ws(",", *(field(name) for name in schema.names))


def load_json_array(spark: SparkSession, path: str, schema: T.StructType | str,
                    id_column: str = "_id") -> DataFrame:
    """Read JSON array files (one array of objects per file) with a declared schema.

    Absent keys become NULL and document ids are kept as written. Each file is parsed whole by one
    task, so large collections should arrive as many files. Rows without an id get a new random
    one; since that value changes on every evaluation, write the result out once before using it.
    """
    df = (spark.read.schema(_as_struct(schema)).option("multiLine", True)
          .option("mode", "FAILFAST").json(path))
    if id_column in df.columns:
        df = df.withColumn(id_column, F.coalesce(F.col(id_column),
                                                 F.regexp_replace(F.expr("uuid()"), "-", "")))
    return df


def import_by_position(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``target`` matching columns by position, not by name.

    A header line that was loaded as data stays a row; remove it afterwards (see
    ``operators.integrity.drop_header_rows``). Values are cast to the target's column types.
    """
    if len(rows.columns) != len(target.columns):
        raise ValueError(f"expected {len(target.columns)} columns, got {len(rows.columns)}")
    aligned = rows.select(*[F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                            for src, field in zip(rows.columns, target.schema.fields)])
    return target.unionByName(aligned)


def import_csv_by_position(spark: SparkSession, path: str, target: DataFrame) -> DataFrame:
    """Append a CSV file to ``target`` by column position, as a database's CSV import does.

    The file is read with the target's column types and no header handling, so a header line
    arrives as a data row (remove it with ``operators.integrity.drop_header_rows``); a value that
    does not fit its column fails the job.
    """
    rows = (spark.read.schema(target.schema).options(**CSV_OPTIONS).option("header", False)
            .option("mode", "FAILFAST").csv(path))
    return import_by_position(target, rows)
