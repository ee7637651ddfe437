from hotfeed.operators.upsert import upsert_by_id
from hotfeed.plans import core, results
from hotfeed.sources import topic


def test_log_is_append_only_and_reads_back(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    recs = core.enriched_records(spark, sf001)
    results.append_result_log(recs, path)
    n = spark.read.parquet(path).count()
    results.append_result_log(recs, path)
    back = spark.read.parquet(path)
    assert back.count() == n == recs.count()
    table = upsert_by_id(back.drop("dt"))
    want = core.upsert_by_id_job(spark, sf001)
    # compared inside Spark: some dates lie beyond what Python can hold
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0
    days = back.selectExpr("count(DISTINCT dt) AS d").first().d
    assert days > 1


def test_kafka_options():
    opts = topic.kafka_stream_options("broker:9092", group_prefix="trend-audit")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "trend.hotlist",
                    "startingOffsets": "earliest", "groupIdPrefix": "trend-audit", "failOnDataLoss": "true",
                    "maxOffsetsPerTrigger": "100000000"}
