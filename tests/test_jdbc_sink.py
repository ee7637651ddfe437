import pytest
from pyspark.sql import functions as F

from helpers import rows
from hotfeed.plans import core
from hotfeed.sinks.jdbc import JdbcUpsertSink, merge_statement


COLS = ("id", "rank_num", "title", "hot_count", "sentiment_score", "sentiment_label", "event_time")


class FakeDatabase:
    """A stand-in for a database: a staging area and a keyed table."""

    def __init__(self, fail_first=0):
        self.staging = {}
        self.table = {}
        self.arrivals = {}
        self.statements = []
        self.fail_first = fail_first

    def write_staging(self, df, name):
        if self.fail_first:
            self.fail_first -= 1
            raise IOError("connection reset (made up for the test)")
        self.staging[name] = [r.asDict() for r in df.collect()]

    def execute(self, sql):
        self.statements.append(sql)
        target, name = sql.split()[2], sql.split(" FROM ")[1].split(" ")[0]
        for r in self.staging[name]:
            place = (r["last_offset"], r["last_partition"])
            if place <= self.arrivals.get(r["id"], (-1, -1)):
                continue
            if target.endswith("_arrivals"):
                self.arrivals[r["id"]] = place
            else:
                self.table[r["id"]] = r | ({"title": self.table[r["id"]]["title"]} if r["id"] in self.table else {})


def test_statements():
    my = merge_statement("hot_results", "stg")
    assert my.startswith("INSERT INTO hot_results (id, rank_num, title,")
    assert "ON DUPLICATE KEY UPDATE rank_num = VALUES(rank_num)" in my and "title = " not in my
    derby = merge_statement("HOT", "STG", "derby")
    assert derby.startswith('MERGE INTO HOT t USING (SELECT s."id",') and '"title" =' not in derby
    pg = merge_statement("hot", "stg", "postgres")
    assert "ON CONFLICT (id) DO UPDATE SET rank_num = EXCLUDED.rank_num" in pg


def test_sink_batches_retries_and_replay(spark, sf001):
    db = FakeDatabase(fail_first=2)
    sink = JdbcUpsertSink("jdbc:none", write_staging=db.write_staging, execute=db.execute, backoff_s=0)
    assert sink.batch_size == 50 and sink.max_retries == 3 and sink.trigger_interval == "2000 milliseconds"
    recs = core.enriched_records(spark, sf001)
    data = sorted(recs.collect(), key=lambda r: (r["offset"], r["partition"]))
    n = len(data)
    bounds = [0, n // 3, 2 * n // 3, n]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        batch = spark.createDataFrame(data[a:b], recs.schema)
        sink(batch, i)
        if i == 1:
            sink(batch, i)
    want = rows(core.upsert_by_id_job(spark, sf001))
    got = sorted((tuple(r[c] for c in COLS) for r in db.table.values()), key=repr)
    assert got == want


def test_retries_give_up(spark):
    db = FakeDatabase(fail_first=10)
    sink = JdbcUpsertSink("jdbc:none", write_staging=db.write_staging, execute=db.execute, backoff_s=0)
    df = spark.createDataFrame([(0, 1, "a", 1, "t", 1, 0, "NEUTRAL", 1)],
                               "partition int, offset bigint, id string, rank int, title string, hot_count bigint, "
                               "sentiment_score int, sentiment_label string, event_time bigint")
    with pytest.raises(IOError):
        sink(df, 0)
    assert db.fail_first == 10 - 4


def test_values_do_not_depend_on_batch_cuts(spark, sf001):
    db = FakeDatabase()
    sink = JdbcUpsertSink("jdbc:none", write_staging=db.write_staging, execute=db.execute, backoff_s=0)
    recs = core.enriched_records(spark, sf001).cache()
    for i, part in enumerate((2, 0, 1, 0)):  # by partition, one of them twice
        sink(recs.where(F.col("partition") % 3 == part), i)
    want = {r["id"]: r for r in core.upsert_by_id_job(spark, sf001).collect()}
    assert db.table.keys() == want.keys()
    for key, row in db.table.items():
        assert all(row[c] == want[key][c] for c in COLS if c != "title")
