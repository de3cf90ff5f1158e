"""Uploaded CSV files held as a header table plus a lines table.

An uploaded file is stored as its header line (`uploads.header`) and its
later lines (`upload_lines`, one row per line). Scanning binds the fields of
every line to the nine funnel columns by header name, in any column order,
entirely with JVM-side string expressions: a regular expression splits
fields (a quoted field may hold commas and doubled quotes), and the header's
column positions are looked up once per file and carried to its lines by a
join on upload_id.

CSV files on storage are read with `read_upload_files` into the same two
tables, so they are scanned and validated the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.exprs import clean_text_field
from funnelscope.plans.storage import Scratch, write_and_read
from funnelscope.settings import UPLOAD_COLUMNS

# One CSV field after its separating comma: a double-quoted field (doubled quotes
# inside) or a run of non-commas. Lines get a leading comma so no match is empty.
# Possessive repeats keep no state to return to, so a field may be of any length.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # what stands for NULL in a path
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BYTE_ORDER_MARK = "﻿"


def strip_line_end(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def split_fields(c: Column) -> Column:
    """Split a CSV line into fields; wrapping quotes are removed and doubled quotes halved."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.substring(x, F.lit(2), F.length(x) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.transform(fields, unquote)


def header_names(header: Column) -> Column:
    """Column names of a header line: byte-order mark and trailing CR removed, quotes unwrapped."""
    no_bom = F.regexp_replace(header, "^" + BYTE_ORDER_MARK, "")
    return split_fields(strip_line_end(no_bom))


def header_positions(uploads: DataFrame) -> DataFrame:
    """Per upload: its header names and the 1-based position of each required column (0 if absent)."""
    h = uploads.select("upload_id", "funnel_id", header_names(F.col("header")).alias("names"))
    return h.select(
        "upload_id", "funnel_id", "names",
        *[F.array_position("names", name).cast("int").alias(f"_pos_{name}") for name in UPLOAD_COLUMNS],
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once a trailing CR is removed."""
    cleaned = lines.select("upload_id", "line_no", strip_line_end(F.col("line")).alias("line"))
    return cleaned.filter(F.col("line") != "")


def csv_scan(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """All-string rows of every uploaded file, one per non-empty data line.

    A field is NULL when the file has no such column, the line is too short,
    or the field is empty. Extra columns are ignored; text such as NA stays.
    """
    pos = header_positions(uploads).drop("names", "funnel_id")
    rows = data_lines(lines).join(pos, "upload_id", "inner")
    fields = split_fields(F.col("line"))
    bound = [
        clean_text_field(F.when(F.col(f"_pos_{name}") > 0,
                                F.try_element_at(F.col("_f"), F.col(f"_pos_{name}")))).alias(name)
        for name in UPLOAD_COLUMNS
    ]
    return rows.withColumn("_f", fields).select(
        F.col("upload_id").cast("bigint"), F.col("line_no").cast("int"), *bound
    )


def upload_shape(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Data rows and header columns of every upload, including uploads with no lines."""
    counts = data_lines(lines).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))
    h = uploads.select("upload_id", F.size(header_names(F.col("header"))).cast("int").alias("n_columns"))
    return h.join(counts, "upload_id", "left").select(
        "upload_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_columns"
    )


def list_texts(spark: SparkSession, path: str) -> DataFrame:
    """Every file below a folder as one row, without looking for partition columns in the names of its subfolders.

    Spark lists up to 10,000 subfolders in one task each. With many small folders, starting the tasks
    takes longer than the listing, so there are only a few per core here.
    """
    tasks = int(spark.conf.get(LISTING_TASKS))
    spark.conf.set(LISTING_TASKS, min(tasks, 4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    finally:
        spark.conf.set(LISTING_TASKS, tasks)


def path_depth(spark: SparkSession, path: str) -> int:
    """How many names the full path of a folder has."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).depth()


def decoded(c: Column) -> Column:
    """Text with its %XX codes resolved; a plus sign stays, and so does text with other percent signs."""
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def read_upload_files(spark: SparkSession, path: str, funnel_id: int | None = None,
                      scratch: Scratch | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a folder of CSV files as (uploads, upload_lines), one upload per file.

    Subfolders named funnel_id=, upload_id= and uploaded_at= (a time, or
    microseconds since 1970) tell a file's funnel, id and upload time. Where
    they are missing, the funnel is the argument, the id a hash of the path
    and the time that of the file's last change. Subfolders with other names
    than `key=value` are left out. A file is read whole by one task, as
    uploaded files are small; many files are read in parallel. With a `scratch`
    scope, the texts are copied into few large files there, so that each file is opened only once.
    """
    file_path = F.col("_metadata.file_path")
    # The names below the folder: its own path may have such names too, which say nothing about the files.
    below = F.regexp_extract(file_path, rf"^[^/]*:(?://[^/]*)?(?:/+[^/]+){{{path_depth(spark, path)}}}(/.*)?$", 1)

    def given(name: str, read: Callable[[Column], Column], otherwise: Column) -> Column:
        value = F.regexp_extract(below, f"/{name}=([^/]*)/", 1)
        return F.when(value == "", otherwise).when(value != NO_VALUE, read(value)).alias(name)

    def time(value: Column) -> Column:
        return F.when(value.rlike(r"^-?\d+$"), F.timestamp_micros(value.try_cast("bigint"))).otherwise(
            decoded(decoded(value)).cast("timestamp"))  # encoded in the folder's name, and again in the path

    texts = list_texts(spark, path).filter(below.rlike("^((/[^/=]+=[^/]*)*/[^/]*)?$")).select(
        given("upload_id", lambda value: value.cast("bigint"), F.xxhash64(file_path)),
        given("funnel_id", lambda value: value.cast("bigint"), F.lit(funnel_id).cast("bigint")),
        file_path.alias("file_name"),
        given("uploaded_at", time, F.col("_metadata.file_modification_time")),
        "value",
    )
    if scratch:
        texts = write_and_read(texts.hint("rebalance"), "csv_texts", scratch)
    pieces = texts.withColumn("p", F.split("value", "\n"))
    uploads = pieces.select("upload_id", "funnel_id", "file_name", F.col("p")[0].alias("header"), "uploaded_at")
    # A final newline leaves one empty piece after the last line; it is not a line.
    lines = pieces.select("upload_id", F.size("p").alias("_n"), F.posexplode("p").alias("pos", "line")).filter(
        (F.col("pos") > 0) & ~((F.col("line") == "") & (F.col("pos") == F.col("_n") - 1)))
    return uploads, lines.select("upload_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
