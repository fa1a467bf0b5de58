"""Intermediate results, kept in the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudsieve.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all of the session's executors run on this machine."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def application_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if shared_dir:
        if not (current_dir or "").startswith(
            filesystem.qualify_path(spark, shared_dir).rstrip("/") + "/"
        ):
            sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fraudsieve-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the application's directory."""
    path = f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    Checkpoint cleanup is left to Spark's ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    application_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by staging it as Parquet.

    Unlike a checkpoint, Parquet supports column pruning and has accurate statistics. Iterative jobs
    need those: Spark's size estimates multiply with every join until query planning hangs.
    """
    path = scratch_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python workers to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
