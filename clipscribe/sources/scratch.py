"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
Spark accurate size statistics for join planning.
"""

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from clipscribe.errors import SetupError
from clipscribe.sources.files import Folder


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise SetupError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clipscribe-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job with no explicit target."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the Spark application exits."""
    return f"{_get_scratch_folder(spark, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame as Parquet in the scratch folder and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize the rows with ``pin`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = pin(
        rows.observe(observation, expr(f"count_if({condition}) AS matches"))
    )
    return materialized, observation.get["matches"]


@lru_cache(maxsize=16)
def _get_scratch_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).make_temporary("scratch")
