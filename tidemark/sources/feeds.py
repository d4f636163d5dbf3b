"""Reading change feeds and publishing results.

Feeds are read with every column type declared, never inferred: a value that
does not parse to its declared type fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from tidemark.spec import FX_RATES_SCHEMA, FeedSpec

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def feed_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a landed feed under ``root``: ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


#: Stands for an unquoted empty CSV field while it is read, so that a quoted one stays empty text.
NO_VALUE = "\0"


CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "nullValue": NO_VALUE,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "escape": '"',
}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Reads a landed table with a declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (default: from the path's extension).
    CSV files carry a header, by which columns are found; others are ignored.  An unquoted
    empty field is NULL and a quoted one is empty text, timestamps have no zone,
    and a missing column or a value that fails to parse aborts the read.  A file whose fields may hold
    ``line_breaks`` is parsed by one task; without them, many tasks share a large file.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        options = CSV_OPTIONS | {"mode": "FAILFAST", "multiLine": str(line_breaks).lower()}
        types = {f.name: f for f in schema}
        header = spark.read.options(**options).csv(path).columns
        found = T.StructType([types.get(name, T.StructField(name, T.StringType())) for name in header])
        return spark.read.schema(found).options(**options).csv(path).select(*schema.names)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported feed format {fmt!r}")


def read_csv_rows(spark: SparkSession, paths: list[str], schema: T.StructType, rejected: str) -> DataFrame:
    """Reads CSV files whose header names the columns of ``schema`` in order, keeping rows that don't parse.

    Such a row has its original text in the added column ``rejected``, which is NULL for all others.  Every
    column is parsed, whichever are used later, so the same rows are rejected each time.
    """
    options = CSV_OPTIONS | {"mode": "PERMISSIVE", "multiLine": "true", "columnPruning": "false", "columnNameOfCorruptRecord": rejected}
    return spark.read.schema(T.StructType([*schema, T.StructField(rejected, T.StringType())])).options(**options).csv(paths)


def read_feed(spark: SparkSession, root: str, spec: FeedSpec, fmt: str = "parquet") -> DataFrame:
    """Reads one change feed from the landing folder ``root`` with its declared schema."""
    return read_table(spark, feed_path(root, spec.name, fmt), spec.schema, fmt)


#: Bytes of the files that a stream takes into one batch, unless their number is given.
BATCH_BYTES = 1 << 30


def read_landed_stream(spark: SparkSession, landing: str, schema: T.StructType, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files in ``landing`` as a stream, with the declared schema.

    ``pattern`` matches names in ``landing``: of files, and of folders whose files are then read.  A
    batch takes ``files_per_batch`` files or, without it, as many as have ``BATCH_BYTES`` together.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(schema).options(**limit).parquet(f"{landing.rstrip('/')}/{pattern}")


def read_fx_rates(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Reads the exchange-rate table (one row per published rate)."""
    return read_table(spark, feed_path(root, "fx_rates", fmt), FX_RATES_SCHEMA, fmt)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """A writer of header CSV in the layout that this module reads; text is kept as it is."""
    return df.write.options(
        header=True, timestampNTZFormat=TIMESTAMP_FORMAT, escape='"', emptyValue='""', nullValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a feed as header CSV in the layout ``read_table`` expects."""
    csv_writer(df).mode("overwrite").csv(path)
