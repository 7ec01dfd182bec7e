"""Headed CSV tables whose broken rows are set aside instead of failing a job or turning into nulls.

Every line is read as text first and then, value by value, as its column's type. A row is kept only
if all of it reads; otherwise the whole line goes to a table of its own with the reason. Columns
are another matter: a file that lacks one or has one too many wasn't written for this table, so it
stops the read before any row is taken.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.sources.staging import file_headers

# How values of each type are written. Text is taken as it is.
_WHOLE_NUMBER = r"[+-]?\d+"
LAYOUTS = {
    "int": _WHOLE_NUMBER,
    "bigint": _WHOLE_NUMBER,
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity",
    "boolean": r"(?i)true|false",
    "timestamp_ntz": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?",
}
# A character that no value has: it makes a whole line one column, and tells null from a quoted empty text.
_UNUSED = "\u0001"


@dataclass(frozen=True)
class CheckedRows:
    """Both parts of a table that was read: its ``rows``, and (file, line, reason) of those ``rejected``."""

    rows: DataFrame
    rejected: DataFrame


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV that :func:`read_checked_csv` reads back unchanged; the folder must not exist yet."""
    plain = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
             for f in df.schema.fields]
    df.select(*plain).write.mode("errorifexists").option("header", "true").csv(path)
    return path


def value_of(text: Column, data_type: T.DataType) -> Column:
    """The value that ``text`` is written for; null if it doesn't read as that type or is out of its range."""
    name = data_type.simpleString()
    if name == "string":
        return text
    if name not in LAYOUTS:
        raise ValueError(f"no CSV layout for type {name}")
    return F.when(text.rlike(rf"\A(?:{LAYOUTS[name]})\z"), text.try_cast(data_type))


def _checked_lines(lines: DataFrame, header: tuple[str, ...], schema: T.StructType, key: str) -> DataFrame:
    """(the schema's columns, file, line, reason) with either the columns or the reason filled."""
    texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))] + [T.StructField("odd", T.StringType())])
    read = F.from_csv("line", texts.simpleString()[len("struct<"):-1].replace(":", " "), {"columnNameOfCorruptRecord": "odd", "nullValue": _UNUSED})
    rows = lines.withColumn("text", read)
    text = {name: F.col("text")[f"c{i}"] for i, name in enumerate(header)}
    value = {f.name: value_of(text[f.name], f.dataType) for f in schema.fields}
    unread = F.concat_ws(", ", *[F.when(text[n].isNotNull() & value[n].isNull(), F.lit(n)) for n in value])
    reason = (F.when(F.col("text")["odd"].isNotNull(), F.lit(f"not {len(header)} fields"))
              .when(unread != "", F.concat(F.lit("unreadable: "), unread))
              .when(text[key].isNull(), F.lit(f"no {key}")))
    rows = rows.withColumns({"reason": reason})
    kept = F.col("reason").isNull()
    return rows.select(*[F.when(kept, value[n]).alias(n) for n in value],
                       *[F.when(~kept, F.col(c)).alias(f"_{c}") for c in ("file", "line", "reason")], (~kept).alias("_rejected"))


def read_checked_csv(spark: SparkSession, path: str, schema: T.StructType, key: str, out: str) -> CheckedRows:
    """Read every headed CSV file under ``path`` by column name, and set rows aside that break ``schema``.

    A row is rejected, with its line as it stands, if it has more or fewer fields than its file's
    header, if a value doesn't read as its column's type, or if ``key`` is null. Other nulls are
    valid. Each line is one row; blank lines are none. A missing, unknown or repeated column fails.

    The files are parsed once: both parts are written to the new folder ``out`` and returned from there.
    """
    files: dict[tuple[str, ...], list[str]] = {}
    for file, header in file_headers(spark, path).items():
        wrong = sorted(set(header) ^ set(schema.fieldNames())) or sorted({c for c in header if header.count(c) > 1})
        if wrong:
            raise ValueError(f"{file}: columns missing, unknown or repeated: {wrong}")
        files.setdefault(tuple(header), []).append(file)
    checked = None
    for header, group in sorted(files.items()):
        lines = (spark.read.schema("line string").options(header="true", sep=_UNUSED, quote="").csv(sorted(group))
                 .select("line", F.col("_metadata.file_path").alias("file")))
        part = _checked_lines(lines, header, schema, key)
        checked = part if checked is None else checked.unionByName(part)
    if checked is None:
        return CheckedRows(spark.createDataFrame([], schema), spark.createDataFrame([], "file string, line string, reason string"))
    checked.write.mode("errorifexists").partitionBy("_rejected").parquet(out)
    written = spark.read.schema(T.StructType([*schema.fields, *checked.schema.fields[len(schema):]])).parquet(out)
    rejected = written.where("_rejected").select(*[F.col(f"_{c}").alias(c) for c in ("file", "line", "reason")])
    return CheckedRows(written.where("NOT _rejected").select(*schema.fieldNames()), rejected)
