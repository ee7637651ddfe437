"""Keep a relational result table up to date from ``foreachBatch``.

For each micro-batch the sink

1. reduces the batch to one row per id with the upsert rule (first title,
   last values by offset then partition), keeping the last arrival's place,
2. writes those rows to a staging table with Spark's JDBC writer in
   batches of ``batch_size`` rows (the ``batchsize`` option),
3. sends one insert-or-update statement from the staging table into the
   result table: a new id is inserted, a known id gets rank_num, hot_count,
   sentiment_score, sentiment_label and event_time overwritten and keeps its
   title,
4. records each id's last arrival in a companion table (id, last_offset,
   last_partition).

Steps 3 and 4 only take rows that arrived after the id's recorded arrival,
so the five overwritten columns do not depend on how the log was cut into
micro-batches, and writing a batch twice leaves the tables as written once.

Each step is retried up to ``max_retries`` times.  The flush interval is the
streaming trigger (``trigger_interval``), so rows reach the database at least
that often.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotfeed.operators.upsert import OVERWRITTEN, RESULT_COLUMNS, keyed_upsert, records_to_rows

DEFAULT_BATCH_SIZE = 50
DEFAULT_FLUSH_INTERVAL_MS = 2000
DEFAULT_MAX_RETRIES = 3


ARRIVAL_COLUMNS = ("id", "last_offset", "last_partition")


def later_rows(staging: str, arrivals: str, columns, q: str = "") -> str:
    """Query for the staged rows that arrived after what ``arrivals`` records for their id."""
    n = lambda c: f"{q}{c}{q}"
    return (f"SELECT {', '.join('s.' + n(c) for c in columns)} FROM {staging} s LEFT JOIN {arrivals} a ON a.{n('id')} = s.{n('id')} "
            f"WHERE a.{n('id')} IS NULL OR s.{n('last_offset')} > a.{n('last_offset')} "
            f"OR (s.{n('last_offset')} = a.{n('last_offset')} AND s.{n('last_partition')} > a.{n('last_partition')})")


def merge_statement(table: str, staging: str, dialect: str = "mysql", arrivals: str | None = None,
                    columns=RESULT_COLUMNS, overwritten=OVERWRITTEN) -> str:
    """The insert-or-update statement from ``staging`` into ``table``, keyed by id."""
    arrivals = arrivals or f"{table}_arrivals"
    cols = ", ".join(columns)
    if dialect in ("mysql", "postgres"):
        insert = f"INSERT INTO {table} ({cols}) {later_rows(staging, arrivals, columns)} "
        if dialect == "mysql":
            return insert + "ON DUPLICATE KEY UPDATE " + ", ".join(f"{c} = VALUES({c})" for c in overwritten)
        return insert + "ON CONFLICT (id) DO UPDATE SET " + ", ".join(f"{c} = EXCLUDED.{c}" for c in overwritten)
    q = '"' if dialect == "derby" else ""
    qc = [f"{q}{c}{q}" for c in columns]
    updates = ", ".join(f"{q}{c}{q} = s.{q}{c}{q}" for c in overwritten)
    return (f"MERGE INTO {table} t USING ({later_rows(staging, arrivals, columns, q)}) s ON t.{q}id{q} = s.{q}id{q} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(qc)}) VALUES ({', '.join('s.' + c for c in qc)})")


def row_statement(table: str, columns=RESULT_COLUMNS, overwritten=OVERWRITTEN) -> str:
    """The insert-or-update statement of one row, with a question mark per column."""
    return (f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join('?' for _ in columns)}) "
            f"ON DUPLICATE KEY UPDATE {', '.join(f'{c}=VALUES({c})' for c in overwritten)}")


def staged_rows(records: DataFrame) -> DataFrame:
    """One row per id with the upsert rule, and where its last arrival stood in the log."""
    placed = records_to_rows(records).withColumns({"last_offset": F.col("offset"), "last_partition": F.col("partition")})
    return keyed_upsert(placed, ["id"], ["title"], (*OVERWRITTEN, *ARRIVAL_COLUMNS[1:]), columns=(*RESULT_COLUMNS, *ARRIVAL_COLUMNS[1:]))


def retry(action: Callable[[], None], max_retries: int, backoff_s: float = 0.5) -> None:
    """Run ``action``; on failure try again, at most ``max_retries`` more times."""
    for attempt in range(max_retries + 1):
        try:
            action()
            return
        except Exception:
            if attempt == max_retries:
                raise
            time.sleep(backoff_s * (2 ** attempt))


@dataclass
class JdbcUpsertSink:
    url: str
    table: str = "hot_results"
    properties: dict = field(default_factory=dict)
    dialect: str = "mysql"
    batch_size: int = DEFAULT_BATCH_SIZE
    flush_interval_ms: int = DEFAULT_FLUSH_INTERVAL_MS
    max_retries: int = DEFAULT_MAX_RETRIES
    staging_table: str | None = None
    backoff_s: float = 0.5
    # Stand-ins for tests; by default Spark's JDBC writer and a driver-side connection.
    write_staging: Callable[[DataFrame, str], None] | None = None
    execute: Callable[[str], None] | None = None

    def __post_init__(self):
        if self.staging_table is None:
            self.staging_table = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"

    @property
    def trigger_interval(self) -> str:
        return f"{self.flush_interval_ms} milliseconds"

    def _write_staging(self, rows: DataFrame, staging: str) -> None:
        props = dict(self.properties)
        props["batchsize"] = str(self.batch_size)
        rows.write.jdbc(self.url, staging, mode="overwrite", properties=props)

    def _execute(self, sql: str) -> None:
        from pyspark import SparkContext

        jvm = SparkContext._active_spark_context._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, str(v))
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(sql)
            stmt.close()
        finally:
            conn.close()

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        """foreachBatch body: ``records`` are processed records (with offset and partition)."""
        rows = staged_rows(records)
        write = self.write_staging or self._write_staging
        run = self.execute or self._execute
        retry(lambda: write(rows, self.staging_table), self.max_retries, self.backoff_s)
        arrivals = f"{self.table}_arrivals"
        for table, columns, overwritten in ((self.table, RESULT_COLUMNS, OVERWRITTEN), (arrivals, ARRIVAL_COLUMNS, ARRIVAL_COLUMNS[1:])):
            sql = merge_statement(table, self.staging_table, self.dialect, arrivals, columns, overwritten)
            retry(lambda sql=sql: run(sql), self.max_retries, self.backoff_s)


def start_jdbc_stream(records: DataFrame, sink: JdbcUpsertSink, checkpoint: str):
    """Start a stream of processed records into the database via ``sink``."""
    return (records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(processingTime=sink.trigger_interval).start())

