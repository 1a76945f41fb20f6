"""Landing files: raw JSON Lines folders named ``batch=<stamp>``.

Landing data enters a job in one of two shapes, both parsed the same way:

* files under a landing root, read as text lines (``read_landing_lines``);
  the ``batch=`` folder becomes a partition column, so a batch filter prunes
  whole folders before any file is opened;
* a table of lines with ``batch``, ``file_name``, ``line_no`` and ``line``,
  as an ingestion service or a lake export hands them over.

Files are split on ``\\n`` only, so a carriage return at the end of a line
stays part of that line and the line count matches the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import LANDING_FIELDS, LANDING_SCHEMA, is_blank, record_fields, record_variant
from .tables import folder_names


def read_landing_lines(
    spark: SparkSession, root: str, from_batch: str | None = None, to_batch: str | None = None
) -> DataFrame:
    """Lines of the landing files: ``batch``, ``file_name`` (full path) and ``line``.

    ``from_batch`` and ``to_batch`` bound the batch stamps inclusively. With a bound,
    only the names of the batch folders are listed, and Spark gets the folders in range.
    """
    if from_batch is None and to_batch is None:
        return _read_lines(spark, root, [root])
    found = [stamp for stamp in landed_batches(spark, root)
             if (from_batch is None or stamp >= from_batch) and (to_batch is None or stamp <= to_batch)]
    return read_batches(spark, root, found).where(batch_range(F.col("batch"), from_batch, to_batch))


def read_batches(spark: SparkSession, root: str, stamps: list[str]) -> DataFrame:
    """Lines of the landing files of the given batches; no other folder is listed or opened."""
    if not stamps:
        return spark.createDataFrame([], "batch string, file_name string, line string")
    return _read_lines(spark, root, [f"{root.rstrip('/')}/batch={stamp}" for stamp in stamps])


def _read_lines(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    return (
        spark.read.schema("value string, batch string")
        .option("lineSep", "\n")
        .option("basePath", root)
        .text(paths)
        .select(
            F.col("batch").cast("string").alias("batch"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value").alias("line"),
        )
    )


def landed_batches(spark: SparkSession, root: str) -> list[str]:
    """Stamps of the batch folders directly under ``root``, ascending."""
    return [name.removeprefix("batch=") for name in folder_names(spark, root) if name.startswith("batch=")]


def batch_range(batch: Column, from_batch: str | None, to_batch: str | None) -> Column:
    """Inclusive stamp range on a batch column; a NULL bound leaves that end open."""
    cond = F.lit(True)
    if from_batch is not None:
        cond = cond & (batch >= F.lit(from_batch))
    if to_batch is not None:
        cond = cond & (batch <= F.lit(to_batch))
    return cond


def parse_lines(lines: DataFrame, source_root: str | None = None, line_col: str = "line") -> DataFrame:
    """One order record per non-blank line: the nine declared fields, ``batch`` and ``source_file``.

    A line that is not exactly one complete JSON object gives a record whose
    nine fields are all NULL. Fields that are missing, JSON null or of a type the
    declared schema cannot hold are NULL; text fields take numbers as their
    digits and objects as their JSON text. ``source_file`` is ``file_name``,
    prefixed with ``source_root`` when the names are relative to a root.
    """
    rec = record_variant(F.col(line_col))
    src = F.col("file_name")
    if source_root:
        src = F.concat(F.lit(source_root.rstrip("/") + "/"), src)
    return lines.where(~is_blank(F.col(line_col))).select(
        *[c for c in record_fields(rec, F.col(line_col))], F.col("batch"), src.alias("source_file")
    )


def read_landing(
    spark: SparkSession, root: str, from_batch: str | None = None, to_batch: str | None = None
) -> DataFrame:
    """Parsed order records of the landing files under ``root`` (see :func:`parse_lines`)."""
    return parse_lines(read_landing_lines(spark, root, from_batch, to_batch))


def empty_records(spark: SparkSession) -> DataFrame:
    """No records, with the landing schema plus ``batch`` and ``source_file``."""
    schema = T.StructType([*LANDING_SCHEMA, *(T.StructField(c, T.StringType()) for c in ("batch", "source_file"))])
    return spark.createDataFrame([], schema)


def read_landing_or_empty(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Like :func:`read_landing`, but a missing landing root is no data rather than an error."""
    from pyspark.errors import AnalysisException

    try:
        df = read_landing(spark, root, **kw)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return empty_records(spark)
        raise


def write_landing_batch(records: DataFrame, root: str, batch: str, max_files: int = 1) -> str:
    """Write records as JSON Lines into ``root/batch=<batch>``, replacing only that folder.

    Only the nine landing fields are written; NULL fields are left out of the
    line, which reads back as NULL. Returns the folder written.
    """
    target = f"{root.rstrip('/')}/batch={batch}"
    (
        records.select(*LANDING_FIELDS)
        .repartition(max_files)
        .write.mode("overwrite")
        .option("ignoreNullFields", "true")
        .json(target)
    )
    return target


def write_landing(records: DataFrame, root: str, files_per_batch: int = 1, compression: str = "none") -> None:
    """Write records as a landing store: JSON Lines under ``root/batch=<stamp>``, all batches at once.

    Each batch folder receives at most ``files_per_batch`` files; NULL fields
    are left out of the lines. ``compression`` is a codec of Spark's text files, such as ``gzip``.
    """
    _salted_by_batch(records, files_per_batch).select(*LANDING_FIELDS, "batch").write.mode(
        "overwrite").option("ignoreNullFields", "true").partitionBy("batch").json(root, compression=compression)


def compact_landing(spark: SparkSession, src_root: str, dst_root: str, n_files: int, compression: str = "gzip") -> None:
    """Rewrite the landing store at ``src_root`` into ``dst_root`` with at most ``n_files`` files per batch.

    Lines are copied as text, byte for byte; only their grouping into files
    changes. The new files are compressed, which readers here undo by the file's name;
    one task reads a gzip file, so large batches want more files, or ``none``. The source is left in place: switching readers to the new root
    and removing the old files is the caller's step once this write succeeded.
    """
    lines = read_landing_lines(spark, src_root)
    (_salted_by_batch(lines, n_files).select("line", "batch")
     .write.mode("overwrite").option("lineSep", "\n").partitionBy("batch").text(dst_root, compression=compression))


def _salted_by_batch(df: DataFrame, files_per_batch: int) -> DataFrame:
    """Spread each batch over at most ``files_per_batch`` shuffle partitions (one file each)."""
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_batch)) if files_per_batch > 1 else F.lit(0)
    return df.repartition("batch", salt)


def write_lines(lines: DataFrame, root: str, files_per_batch: int = 1) -> None:
    """Write a lines table (``batch``, ``file_name``, ``line_no``, ``line``) as landing text files.

    Each batch folder receives at most ``files_per_batch`` files. All lines of
    one source file go to the same output file, in ``line_no`` order, and
    keep their text byte for byte.
    """
    salt = F.pmod(F.xxhash64("file_name"), F.lit(files_per_batch)) if files_per_batch > 1 else F.lit(0)
    (
        lines.withColumn("_part", salt)
        .repartition("batch", "_part")
        .sortWithinPartitions("batch", "_part", "file_name", "line_no")
        .select("batch", "line")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .partitionBy("batch")
        .text(root)
    )
