"""Pipe-delimited text with a header line, read into a declared schema.

Every field is read as text and cast by header name, never by position and
never with type inference: inference scans the data, reads ``-1234,56`` as
a number in some locales, and a positional schema silently mislabels
columns when a delivery reorders them. A delivery may hold several files,
and each is bound by its own header.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.operators.iteration import materialize
from riskbook.sources import schemas

_PLACE = T.StructType([T.StructField("_file", T.StringType()), T.StructField("_block", T.LongType()),
                       T.StructField("_row", T.LongType())])


def _first_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, header``: a hash of the first line of every file at ``path`` that has one.

    Only numbers are kept per file. Kept texts would make Spark sort all lines of a file in memory.
    """
    lines = (spark.read.text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
             .filter("block = 0 AND trim(value) <> ''")
             .select("file", F.xxhash64("value").alias("line"), F.monotonically_increasing_id().alias("at")))
    return lines.groupBy("file").agg(F.min_by("line", "at").alias("header"))


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files at ``path`` under each different header line."""
    groups: dict[int, list[str]] = {}
    for row in _first_lines(spark, path).sort("file").collect():
        groups.setdefault(row["header"], []).append(unquote(row["file"]))
    start = F.col("_metadata.file_block_start") == 0
    return {spark.read.text(files[0]).filter(start & (F.trim("value") != "")).first()["value"]: files for files in groups.values()}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|", encoding: str = "UTF-8",
                   bind: Callable[[DataFrame, T.StructType], DataFrame] = schemas.bind_schema) -> DataFrame:
    """Read delimited text at ``path`` and bind its header names to ``schema``.

    Empty fields read as null, blank lines are skipped, and values keep
    their spaces and case. ``bind`` turns the text columns of files that share
    a header into ``schema``; by default every header needs all fields.
    Files without any line give no rows.
    """
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("encoding", encoding).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST").option("enforceSchema", False))
    parts = [bind(reader.csv(files), schema) for files in files_by_header(spark, path).values()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_tolerantly(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|", encoding: str = "UTF-8",
                    optional: tuple[str, ...] = ()) -> DataFrame:
    """Every line of delimited text at ``path``: the fields of ``schema``, and ``faulty_line``.

    A line is faulty if it has more fields than its file's header, or a number
    that cannot be read. Then ``faulty_line`` is the line as delivered and all
    other columns are null. A line that ends early lacks its last fields. A
    header may leave out ``optional`` fields only; they are null.
    """
    by_name = {f.name.lower(): f for f in schema}

    def read(header: str, files: list[str]) -> DataFrame:
        names = [n.strip().strip('"') for n in header.lstrip("\ufeff").split(sep)]
        known = {n.lower(): i for i, n in enumerate(names)}
        if missing := [n for n in by_name if n not in known and n not in optional]:
            raise schemas.SchemaBindingError(f"columns {missing} are missing; input has {names}")
        typed = [T.StructField(f"_{i}", by_name[n.lower()].dataType if n.lower() in by_name else T.StringType()) for i, n in enumerate(names)]
        # All columns are parsed, whichever a query needs, so that a line is faulty in every query or in none.
        rows = (spark.read.schema(T.StructType([*typed, T.StructField("_line", T.StringType())]))
                .option("header", True).option("sep", sep).option("encoding", encoding).option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", "_line").option("columnPruning", False)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(files))
        fields = F.split("_line", f"\\Q{sep}\\E", -1)
        unread = [F.col(f.name).isNull() & (F.coalesce(F.get(fields, F.lit(i)), F.lit("")) != "")
                  for i, f in enumerate(typed) if not isinstance(f.dataType, T.StringType)]
        faulty = F.col("_line").isNotNull() & reduce(Column.__or__, unread, F.size(fields) >= len(names))
        value = lambda f: F.col(f"_{known[f.name.lower()]}") if f.name.lower() in known else F.lit(None).cast(f.dataType)
        return rows.select(*(F.when(~faulty, value(f)).alias(f.name) for f in schema), F.when(faulty, F.col("_line")).alias("faulty_line"))

    parts = [read(*group) for group in files_by_header(spark, path).items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], T.StructType([*schema, T.StructField("faulty_line", T.StringType())]))


def read_delimited_products(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """The product master; a file without ``ul_id`` or ``ul_type`` gives null in both."""
    return read_delimited(spark, path, schemas.PRODUCTS, sep,
                          bind=lambda df, schema: schemas.bind_schema(schemas.conform_optional_columns(df), schema))


def read_delimited_composition(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Index composition delivered without line numbers.

    ``seq`` is the place of an edge in the delivery, from 1, through the files
    in the order of their paths; header and blank lines do not count.
    """
    def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
        placed = df.withColumns({"_file": F.col("_metadata.file_path"), "_block": F.col("_metadata.file_block_start"),
                                 "_row": F.monotonically_increasing_id()})
        return schemas.bind_schema(placed, schema, schemas.COMPOSITION_SOURCE_NAMES,
                                   required=(*schemas.COMPOSITION_REQUIRED, *_PLACE.names))

    # Spark reads long files in blocks and in any order; rows within a block stay in order.
    edges = materialize(read_delimited(spark, path, T.StructType([*schemas.COMPOSITION, *_PLACE]), sep, bind=bind))
    blocks = edges.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (edges.join(before, ["_file", "_block"])
            .withColumn("seq", F.col("_before") + F.col("_row") - F.col("_first") + 1)
            .select(*schemas.COMPOSITION.names))


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write ``df`` as delimited text with a header; null becomes an empty field.

    ``path`` must not exist yet: nothing already there is replaced.
    """
    (df.write.mode("errorifexists").option("header", True).option("sep", sep)
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))
