"""Readers for the raw feeds and service logs, always under a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.schemas import NUMBER_TEXT, RAW_SCHEMAS, RAW_TABLES, SERVICE_SCHEMAS

# Texts that mean "missing" in CSV exports of the feeds.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
    "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def table_path(data_dir: str, table: str) -> str:
    """Location of a table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, path: str, table: str, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Read one raw feed with its declared schema.

    Parquet is read with the schema directly. CSV is read by header name as
    text: texts that mean missing become NULL in every column, all other text is kept
    as it is, and each number is cast leniently to its declared type. The listening
    counters of CSV feeds are decimals (YYYYMMDD dates stay text; parsing happens at
    ingestion). A missing path fails the job. For ``line_breaks`` see :func:`read_feed_text`.
    """
    if fmt == "parquet":
        return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported feed format: {fmt}")
    text = read_feed_text(spark, path, table, line_breaks)
    return text.select(*[
        _lenient(F.when(~F.col(f.name).isin(*CSV_NULL_TOKENS), F.col(f.name)),
                 T.DoubleType() if isinstance(f.dataType, T.IntegerType) else f.dataType).alias(f.name)
        for f in RAW_SCHEMAS[table].fields])


def _lenient(text: Column, kind: T.DataType) -> Column:
    """Text cast to its declared type, or NULL; whole numbers may be written as decimals, like 3.0."""
    if isinstance(kind, T.StringType):
        return text
    number = F.when(text.rlike(NUMBER_TEXT), text)
    if isinstance(kind, T.IntegralType):
        exact = number.try_cast("decimal(38,6)")
        return F.when(exact == F.floor(exact), exact.try_cast(kind))
    return number.try_cast(kind)


def read_feed_text(spark: SparkSession, path: str, table: str, line_breaks: bool = True) -> DataFrame:
    """A CSV feed exactly as written: every declared column as text, by header name.

    Only an empty field is missing; tokens such as ``NA`` stay text so that a
    strict load can reject them. Quoted text may hold commas, doubled quotes and, with
    ``line_breaks``, line breaks. One task then reads a whole file; without them Spark
    splits large files among tasks.
    """
    schema = RAW_SCHEMAS[table]
    text = spark.read.csv(path, header=True, inferSchema=False, multiLine=line_breaks, quote='"', escape='"')
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return text.select(*[F.col(f"`{f.name}`").alias(f.name) for f in schema.fields])


def read_service_log(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a service log (requests, predictions, feedback) with its declared schema."""
    return spark.read.schema(SERVICE_SCHEMAS[table]).parquet(path)


def load_raw_tables(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw feeds stored as Parquet under ``data_dir``, keyed by table name."""
    return {t: read_feed(spark, table_path(data_dir, t), t) for t in tables}


def load_service_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A service log stored as Parquet under ``data_dir``."""
    return read_service_log(spark, table_path(data_dir, table), table)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream with a declared schema.

    ``path`` is a folder that new files arrive in; a single file is streamed
    by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
