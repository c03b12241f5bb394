"""Table access for a data directory, which holds a warehouse and raw inputs stored as ``<name>.parquet``."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatebook.schema import REVIEW_SCHEMAS
from gatebook.sources.files import read_files, read_input
from gatebook.sources.warehouse import Warehouse

TRIAL_RUN = "trial"


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current users table."""
    return Warehouse(spark, data_dir).users()


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full login log."""
    return Warehouse(spark, data_dir).login_logs()


def split_into_loads(logs: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``logs`` into ``num_batches`` similarly sized batches by ascending ``log_id`` range."""
    bounds = [
        int(quantile)
        for quantile in logs.approxQuantile(
            "log_id", [i / num_batches for i in range(1, num_batches)], 0.001
        )
    ]
    above_bounds = [
        lit(True),
        *(col("log_id") > min(bound, 2**63 - 1) for bound in bounds),
        lit(False),
    ]
    return [
        logs.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of the raw input ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_raw_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw input ``name`` with its declared schema."""
    return read_input(spark, name, get_input_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the staff or account owner review table ``name`` with its declared schema."""
    return read_files(spark, get_input_path(data_dir, name), REVIEW_SCHEMAS[name])


def sandbox(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded from ``data_dir`` for queries that run a job."""
    return Warehouse(spark, data_dir).sandbox()
