"""CSV and Parquet files: scanning raw CSV drops and writing report files.

Writers never delete anything they did not create in the same call; output
folders are replaced through Spark's own overwrite mode, which is the
documented way to replace a report's previous version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.parsing import typed_double, typed_integer, typed_timestamp


# Outer spaces tell categories apart, so writers keep them.
AS_WRITTEN = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# Any text survives: quotes are doubled, and line breaks inside quotes belong to the text.
EXACT = {"header": True, "escape": '"', "lineSep": "\n", **AS_WRITTEN}


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """A header CSV with column types inferred from the values (one extra pass over the data)."""
    return spark.read.options(header=True, inferSchema=True, **options).csv(path)


def write_exact_csv(df: DataFrame, path: str) -> None:
    """A folder of header CSV files that :func:`read_exact_csv` turns back into the same rows; replaces an earlier version.

    Every value is written with all its digits. NULL is an empty cell, empty text a pair of quotes.
    """
    df.select(*[F.col(c).cast("string") for c in df.columns]).write.mode("overwrite").options(**EXACT).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from header CSV files, found by their names; text is taken as it is."""
    # Empty cells are read as a code point that is no character, so that they differ from empty text.
    text = spark.read.options(multiLine=True, nullValue="\uffff", **EXACT).csv(path)
    return text.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV read with every column as text: nothing is inferred or lost."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def cast_by_name(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to the types declared *by name*; undeclared columns are kept.

    Missing-value tokens and text that does not fit the declared type become
    NULL (see ``functions.parsing``).
    """
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in raw.columns:
        t = declared.get(c)
        if t is None or isinstance(t, T.StringType):
            cols.append(raw[c])
        elif isinstance(t, T.LongType):
            cols.append(typed_integer(c, "bigint").alias(c))
        elif isinstance(t, T.IntegerType):
            cols.append(typed_integer(c, "int").alias(c))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            cols.append(typed_double(c).alias(c))
        elif isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            cols.append(typed_timestamp(c).alias(c))
        else:
            cols.append(raw[c].try_cast(t).alias(c))
    return raw.select(*cols)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A header CSV with types declared by column name (not position); extra columns kept."""
    return cast_by_name(read_csv_text(spark, path), schema)


def write_csv_folder(df: DataFrame, path: str, header: bool = False) -> None:
    """Write a folder of CSV part files, replacing an earlier version of the report."""
    df.write.mode("overwrite").options(header=header, **AS_WRITTEN).csv(path)


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write one CSV file with a header at ``path`` and return it.

    Upstream work stays parallel; only the final write runs in one task (a
    shuffle into one partition, not a coalesce that would serialise the
    whole plan). The part file is written to a fresh sibling folder made by
    this call and moved to ``path``, in place of an earlier version of the
    report; that folder is then removed.
    """
    spark = df.sparkSession
    staging = f"{path}.parts-{uuid.uuid4().hex}"
    df.repartition(1).write.options(header=True, **AS_WRITTEN).csv(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(parts[0], target, how)
    fs.delete(staging_path, True)
    return path


def add_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty file: it exists or it doesn't, so it can commit what was written before it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()


def markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the markers in a folder; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
