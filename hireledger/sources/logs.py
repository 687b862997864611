"""Read the loaders' logs as rows of ``file_path``, ``line_no`` and ``line``.

A log folder holds plain text files, or logs that a collector has shipped in chunks under escaped names, as
``file_path=<name>/first_line=<number>/<chunk>``. That layout supports any file name on any file system.
"""

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireledger.errors import TableNotFoundError
from hireledger.folders import Folder
from hireledger.operators.relational import union_batches
from hireledger.session import materialize, make_scratch_path

LOG_SCHEMA = "file_path string, line_no bigint, line string"

_CHUNK_DIR_PREFIX = "file_path="
# Spark skips names that look hidden or partially copied, expands glob characters, and fails on a colon.
_UNSUPPORTED_NAME_PATTERN = re.compile(r"(?:^|/)[_.]|\._COPYING_$|[:*?\[\]{}\\]")


def _read_plain(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    # File paths are percent-encoded, but plus signs are literal and must be escaped before decoding.
    full_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return spark.read.text([f"{folder}/{name}" for name in names], lineSep="\n").select(
        F.substr(full_path, F.lit(len(folder) + 2)).alias("file_path"),
        F.expr("1L AS first_line"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
    )


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(
        "value string, file_path string, first_line bigint"
    ).option("basePath", folder)
    paths = [
        f"{folder}/{name}"
        for name in Folder(spark, folder).names()
        if name.startswith(_CHUNK_DIR_PREFIX)
    ]
    chunks_df = reader.text(paths, lineSep="\n")
    return chunks_df.selectExpr(
        "file_path", "first_line", "_metadata.file_block_start AS split", "value"
    )


def _copy_as_chunks(spark: SparkSession, log_dir: Folder, names: list[str]) -> str:
    """Copy files that Spark cannot open by name to the shared scratch folder, under escaped names."""
    scratch_dir = Folder(spark, make_scratch_path(spark, "logs"))
    for name in names:
        escaped = re.sub(r"[\x00-\x7F]", lambda match: quote(match[0], safe=""), name)
        log_dir.copy_file(
            name, scratch_dir, f"{_CHUNK_DIR_PREFIX}{escaped}/first_line=1/whole.txt"
        )
    scratch_dir.remove_on_exit()
    return scratch_dir.absolute()


def read_logs(
    spark: SparkSession, folder: str, recursive: bool = True, suffix: str = ""
) -> DataFrame:
    """Read all logs whose names end in ``suffix``, even names with special characters. Paths are relative to ``folder``.

    Large files are read in parallel splits. Line numbers are computed from the position within a split plus
    the line counts of the preceding splits. The files are read only once, as they may still be growing.
    A missing folder or an unreadable file raises, so that reports do not mistake it for a day with no activity.
    """
    log_dir = Folder(spark, folder)
    if not log_dir.exists():
        raise TableNotFoundError(f"there is no log folder at {folder}")
    names = [
        name
        for name in log_dir.files(recursive)
        if name.endswith(suffix) and not name.startswith(_CHUNK_DIR_PREFIX)
    ]
    root = log_dir.absolute().rstrip("/")
    unsupported_names = set(filter(_UNSUPPORTED_NAME_PATTERN.search, names))
    source_dfs = [
        _read_plain(
            spark, root, [name for name in names if name not in unsupported_names]
        )
    ]
    if unsupported_names:
        source_dfs.append(
            _read_chunks(
                spark, _copy_as_chunks(spark, log_dir, sorted(unsupported_names))
            )
        )
    if any(name.startswith(_CHUNK_DIR_PREFIX) for name in log_dir.names()):
        chunks_df = _read_chunks(spark, root).filter(
            F.col("file_path").endswith(suffix)
        )
        source_dfs.append(
            chunks_df
            if recursive
            else chunks_df.filter(~F.col("file_path").contains("/"))
        )

    lines_df = materialize(
        union_batches(*source_dfs)
        .withColumns(
            {
                "position": F.monotonically_increasing_id(),
                "line": F.regexp_replace("value", r"\r\z", ""),
            }
        )
        .drop("value")
    )
    preceding_window = (
        Window.partitionBy("file_path", "first_line")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets_df = (
        lines_df.groupBy("file_path", "first_line", "split")
        .agg(F.min("position").alias("start"), F.count("*").alias("size"))
        .withColumn(
            "lines_before", F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
        )
    )
    return lines_df.join(
        split_offsets_df, ["file_path", "first_line", "split"]
    ).selectExpr(
        "file_path", "first_line + lines_before + position - start AS line_no", "line"
    )


def read_log_lines(
    spark: SparkSession, path: str, recursive: bool = True, suffix: str = ""
) -> DataFrame:
    """Read log lines from a folder of text files or, if the path ends in ``.parquet``, a table of shipped logs.

    ``recursive`` and ``suffix`` only limit which text files are read; callers must still filter by path.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    return read_logs(spark, path, recursive, suffix)
