"""Load the feed's tables from a folder of Parquet datasets.

Each table is ``<folder>/<name>.parquet``: a single file or a directory of
files.  Readers select only the columns a job needs, so the Parquet scan
prunes the rest (the payload column is the widest by far).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

TOPIC_MESSAGES = "topic_messages"
GROUP_OFFSETS = "group_offsets"
HOT_RESULTS = "hot_results"
LEXICON_ENTRIES = "lexicon_entries"
TITLE_RATINGS = "title_ratings"

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def single_path_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source treats a plain path as its base directory and
    refuses a single file; a one-character class around the last letter
    makes the same path a glob, which the source accepts.
    """
    stripped = path.rstrip("/")
    return stripped[:-1] + "[" + stripped[-1] + "]"
