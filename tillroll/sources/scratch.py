"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local
from tillroll.sources import files

_materialized_step_paths: ContextVar[list[str]] = ContextVar(
    "folders of the steps that a function has stored"
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unconfigured."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared temporary directory that exists for the lifetime of the application."""
    return files.create_temporary_folder(spark, get_shared_dir(spark), "tillroll")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss and truncates the lineage. Parquet also enables
    column pruning downstream and gives the planner an actual size for choosing join strategies.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    _materialized_step_paths.get([]).append(scratch_dir)
    rows.write.parquet(f"{scratch_dir}/rows")
    return files.read_parquet(spark, [f"{scratch_dir}/rows"], rows.schema)


def materialized(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete its materialized intermediate results."""

    @wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _materialized_step_paths.set(step_paths := [])
        try:
            df = function(*args, **kwargs)
        finally:
            _materialized_step_paths.reset(token)
        result = materialize(df)
        for path in step_paths:
            files.remove_temporary_folder(df.sparkSession, path)
        return result

    return wrapper
