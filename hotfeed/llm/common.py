"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from hotfeed.session import checkpoint_root
from hotfeed.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The given columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def scratch_path(spark: SparkSession, what: str) -> str:
    """A new path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{what}-{uuid.uuid4().hex}"


def stored(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder once and read it back.

    Later steps then read only the columns they need, and an executor lost
    after this point costs a reread, not a recomputation.
    """
    path = scratch_path(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
