"""Reading raw staging sources with declared schemas, and loading them as tables.

A source is a Parquet or header CSV file (or folder) per table. Each is read
with its declared schema: declared columns missing from the source become
NULL, extra columns are kept after the declared ones, and nothing is dropped
or rewritten.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import STAGING_SCHEMAS

BYTE_ORDER_MARK = "\ufeff"
# Read marker for a quoted empty field, so it stays the empty string while an
# unquoted empty field reads as NULL.
QUOTED_EMPTY = "\u0000quoted-empty\u0000"
# Tokens read as NULL in raw CSV text, besides the empty field.
CSV_NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "None", "nan", "NaN", "<NA>", "#N/A", "n/a"]


def normalize_table_name(raw_name: str) -> str:
    """Table name of a raw file: drop the extension, lower-case, runs of other characters to '_'."""
    stem = raw_name.rsplit(".", 1)[0] if "." in raw_name else raw_name
    return re.sub(r"[^a-z0-9]+", "_", stem.lower()).strip("_")


def normalize_table_name_column(raw: Column) -> Column:
    """The same rule as :func:`normalize_table_name`, as a Spark expression."""
    stem = F.when(F.instr(raw, ".") > 0,
                  F.regexp_extract(raw, r"^(.*)\.[^.]*$", 1)).otherwise(raw)
    collapsed = F.regexp_replace(F.lower(stem), "[^a-z0-9]+", "_")
    return F.regexp_replace(collapsed, "^_+|_+$", "")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns first, cast to their types (missing ones NULL), extras after."""
    present = {c.lower(): c for c in df.columns}
    declared = []
    for field in schema.fields:
        if field.name in present:
            declared.append(F.col(present[field.name]).cast(field.dataType).alias(field.name))
        else:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    names = {f.name for f in schema.fields}
    extras = [F.col(c) for c in df.columns if c.lower() not in names]
    return df.select(*declared, *extras)


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` conformed to its declared schema."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = STAGING_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def _parsed(field: T.StructField) -> Column:
    """A text column as its declared type; text that does not fit raises an error."""
    text = F.col(field.name)
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, T.IntegralType):
        number = text.try_cast("decimal(38,9)")
        value = F.coalesce(value, F.when(number == F.floor(number), number.try_cast(field.dataType)))
    problem = F.concat(F.lit(f"{field.name} cannot hold the value "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(problem)).otherwise(value)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a record of a CSV may reach over several lines: some line has an odd number of quotes."""
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None,
                   null_tokens: tuple[str, ...] | list[str] = tuple(CSV_NULL_TOKENS),
                   multiline: bool | None = None) -> DataFrame:
    """Read a header CSV with the declared schema; text keeps case and spaces.

    Every column is read as text first, then the declared types are applied.
    An unquoted empty field is NULL and a quoted one is the empty string. The
    raw-null tokens (if any) are NULL in all but declared text columns, whose
    text is kept as it is. Whole numbers may be written like ``12.0``. A value
    that its type cannot hold, and a record with too few or too many fields,
    fail the read.

    Files are split across tasks, unless a quoted field holds a line break:
    then each file is parsed in one task. ``multiline`` says so where it is
    known; by default the files are searched for such fields first.
    """
    if multiline is None:
        multiline = has_quoted_line_breaks(spark, path)
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("multiLine", multiline)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", "").option("emptyValue", QUOTED_EMPTY)
           .option("inferSchema", False).option("mode", "FAILFAST")
           .csv(path))
    tokens = list(null_tokens)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)} if schema else set()

    def clean(c: str) -> Column:
        name = c.lstrip(BYTE_ORDER_MARK).strip().lower()
        value = F.col(f"`{c}`")
        value = F.when(value == QUOTED_EMPTY, F.lit("")).otherwise(value)
        if tokens and name not in texts:
            value = F.when(value.isin(tokens), F.lit(None)).otherwise(value)
        return value.alias(name)

    cleaned = raw.select(*[clean(c) for c in raw.columns])
    if schema is None:
        return cleaned
    present = set(cleaned.columns)
    declared = [
        (_parsed(f) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    names = {f.name for f in schema.fields}
    return cleaned.select(*declared, *[F.col(c) for c in cleaned.columns if c not in names])


class StagingTables:
    """Lazily read staging tables from one folder of ``{name}.parquet`` sources."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_parquet_table(self.spark, self.data_dir, name)
        return self._cache[name]


def normalize_table_names(column_descriptions: DataFrame) -> DataFrame:
    """One row per distinct non-NULL raw file name with its staging table name."""
    raw = column_descriptions.select(F.col("table_name").alias("raw_name")).filter(
        F.col("raw_name").isNotNull()).distinct()
    return raw.select("raw_name", normalize_table_name_column(F.col("raw_name")).alias("table_name"))
