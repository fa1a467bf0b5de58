"""Read text files as numbered lines without forcing a whole file through a single task.

Files are identified by their path relative to the input root, so names in different directories
do not collide. With ``chunked``, each file is a directory of chunks ordered by name.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fraudsieve.operators.joins import lookup_join
from fraudsieve.sources import filesystem
from fraudsieve.sources.workspace import materialize, scratch_folder

# Under these settings Spark neither splits files nor packs several into one task.
_ONE_TASK_PER_FILE_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"),
    str(1 << 42),
)


class TextFiles:
    """The text files at an input path, which may be a file, a directory or a glob."""

    def __init__(self, spark: SparkSession, path: str, chunked: bool = False):
        self._spark = spark
        self._path = path
        self._chunked = chunked

    def listing(self) -> DataFrame:
        """Return ``file_name, uris`` for each non-empty file, without opening any of them."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        grouped_files = reader.load(self._path).groupBy(
            self._file_name().alias("file_name")
        )
        return grouped_files.agg(collect_list("_metadata.file_path").alias("uris"))

    def scan(
        self,
        reader: DataFrameReader | DataStreamReader | None = None,
        uris: Sequence[str] = (),
    ) -> DataFrame:
        """Read the lines of all files, or of ``uris``, with file name, chunk and split offset."""
        paths = [filesystem.uri_to_glob(uri) for uri in uris] or self._path
        lines_df = (reader or self._spark.read).text(
            paths, lineSep="\n", recursiveFileLookup=True
        )
        return lines_df.select(
            self._file_name().alias("file_name"),
            col("_metadata.file_name").alias("chunk"),
            col("_metadata.file_block_start").alias("split_start"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        )

    def _file_name(self) -> Column:
        fs, hadoop_path = filesystem.get_filesystem_and_path(self._spark, self._path)
        if fs.isFile(hadoop_path):
            hadoop_path = fs.makeQualified(hadoop_path).getParent()
        root = re.sub(
            r"[^/]*[*?\[{].*", "", fs.makeQualified(hadoop_path).toUri().getPath()
        )
        depth = len(re.findall("[^/]+", root))
        chunk_suffix = "/[^/]*" if self._chunked else ""
        relative_path_regex = (
            rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/(.*){chunk_suffix}$"
        )
        encoded_path = regexp_extract("_metadata.file_path", relative_path_regex, 1)
        return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def collect_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Materialize one row per split of an unshuffled ``TextFiles.scan``, in a single pass.

    Each row has the offset that ``number_lines`` needs, plus the ``file_name`` and ``line_no`` of
    the split's first line. If the split starts a file or chunk (``is_opening``), the row also has
    that line's ``line_text``, so finding headers needs no extra pass.
    """
    return materialize(_aggregate_split_metadata(scan_df))


def number_lines(scan_df: DataFrame, splits_df: DataFrame | None = None) -> DataFrame:
    """Convert an unshuffled ``TextFiles.scan`` to ``file_name, line_no, line_text``.

    Lines within a split are read in order, so a line's number is its position in the split plus
    the line count of the file's earlier splits. Pass the result of ``collect_split_metadata`` as
    ``splits_df`` to avoid recomputing those counts.
    """
    lines_df = _with_split_positions(scan_df)
    offsets_df = (
        _aggregate_split_metadata(scan_df) if splits_df is None else splits_df
    ).select("split", "offset")
    return lookup_join(
        lines_df, offsets_df, "split", spread_by="position", hot_keys=()
    ).select(
        "file_name", (col("position") + col("offset")).alias("line_no"), "line_text"
    )


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's first non-empty line as ``file_path, line``, without a full scan."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | _ONE_TASK_PER_FILE_CONF).items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    lines_df = session.read.text(path).select(
        "_metadata.file_path", col("value").alias("line")
    )
    scratch_path = scratch_folder(spark, "first-lines")
    _first_row_per_partition(lines_df.filter(col("line") != "")).write.parquet(
        scratch_path
    )
    return spark.read.schema(lines_df.schema).parquet(scratch_path)


def _with_split_positions(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumns(
        {
            "position": monotonically_increasing_id(),
            "split": concat_ws("/", "file_name", "chunk", "split_start"),
        }
    )


def _aggregate_split_metadata(scan_df: DataFrame) -> DataFrame:
    is_first_split = col("split_start") == 0
    file_window = Window.partitionBy("file_name").orderBy("chunk", "split_start")
    return (
        _with_split_positions(scan_df)
        .groupBy("split", "file_name", "chunk", "split_start")
        .agg(
            F.min("position").alias("first_position"),
            count("*").alias("lines"),
            min_by(when(is_first_split, col("line_text")), "position").alias(
                "line_text"
            ),
            # ``mode`` makes Spark keep one aggregation buffer per split instead of sorting lines.
            mode(is_first_split).alias("is_opening"),
        )
        .withColumn("line_no", F.sum("lines").over(file_window) - col("lines") + 1)
        .withColumn("offset", col("line_no") - col("first_position"))
        .select("split", "offset", "file_name", "line_no", "is_opening", "line_text")
    )


def _first_row_per_partition(rows: DataFrame) -> DataFrame:
    """Apply only the ``LocalLimit`` of a limit to stop each scan early. No public API does this."""
    spark = rows.sparkSession
    local_limit = rows.limit(1)._jdf.queryExecution().analyzed().child()
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        spark._jsparkSession, local_limit
    )
    return DataFrame(jdf, spark).hint("rebalance")
