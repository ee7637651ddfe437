from hotfeed.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("upsert_by_id", "decode_items", "rank_moves", "token_pagerank", "stream_ingest_upsert",
                 "near_duplicate_titles", "consumer_lag"):
        assert name in jobs


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "reject_reason_counts", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", sf0001, out]) == 2
