from helpers import rows
from hotfeed.operators.upsert import merge_into, upsert_by_id, upsert_by_title_rank
from hotfeed.operators.upsert_state import merge_batch, visible

SCHEMA = ("partition int, offset bigint, id string, rank int, title string, hot_count bigint, "
          "sentiment_score int, sentiment_label string, event_time bigint")
# Arrivals of the upsert example: two colliding titles share id 1efcae.
ARRIVALS = [
    (0, 1, "1efcae", 1, "Aa", 10, 0, "NEUTRAL", 3000),
    (0, 2, "1efcae", 1, "Aa", 20, 0, "NEUTRAL", 2000),
    (0, 3, "1efcae", 1, "BB", 30, 0, "NEUTRAL", 1000),
    (0, 4, "1efcaf", 2, "Aa", 40, 0, "NEUTRAL", 4000),
    (0, 4, "1efcaf", 2, "Aa", 40, 0, "NEUTRAL", 4000),
]
OVERWRITTEN = ("rank_num", "hot_count", "sentiment_score", "sentiment_label", "event_time")


def test_first_title_last_values(spark):
    out = upsert_by_id(spark.createDataFrame(ARRIVALS, SCHEMA))
    assert rows(out, "id", "title", "hot_count", "event_time") == [
        ("1efcae", "Aa", 30, 1000), ("1efcaf", "Aa", 40, 4000)]


def test_null_first_title_stays(spark):
    data = [(0, 1, "x", 1, None, 1, 0, "NEUTRAL", 1), (0, 2, "x", 1, "later", 2, 0, "NEUTRAL", 2)]
    out = upsert_by_id(spark.createDataFrame(data, SCHEMA))
    assert rows(out, "id", "title", "hot_count") == [("x", None, 2)]


def test_order_is_offset_then_partition(spark):
    data = [(1, 5, "x", 1, "p1", 1, 0, "NEUTRAL", 1), (0, 5, "x", 1, "p0", 2, 0, "NEUTRAL", 2),
            (3, 4, "x", 1, "p3", 3, 0, "NEUTRAL", 3)]
    out = upsert_by_id(spark.createDataFrame(data, SCHEMA))
    assert rows(out, "id", "title", "hot_count") == [("x", "p3", 1)]


def test_batches_give_same_table(spark):
    data = [(p, o, f"id{o % 3}", o % 5, f"t{o % 7}", o * 10, 0, "NEUTRAL", o) for o in range(40) for p in (0, 1)]
    full = rows(upsert_by_id(spark.createDataFrame(data, SCHEMA)))
    # cut into batches in an order that is not the arrival order
    batches = [data[20:], data[:7], data[7:20]]
    state = None
    for b in batches:
        df = spark.createDataFrame(b, SCHEMA).withColumnRenamed("rank", "rank_num")
        state = merge_batch(state, df, ["id"], ["title"], OVERWRITTEN)
        state = spark.createDataFrame(state.collect(), state.schema)
    inc = visible(state).select("id", "rank_num", "title", "hot_count", "sentiment_score", "sentiment_label",
                                "event_time")
    assert rows(inc) == full
    # applying a batch twice changes nothing
    again = merge_batch(state, spark.createDataFrame(batches[1], SCHEMA).withColumnRenamed("rank", "rank_num"),
                        ["id"], ["title"], OVERWRITTEN)
    assert rows(visible(again).select(*inc.columns)) == full


def test_merge_into_existing(spark):
    existing = spark.createDataFrame(
        [("1efcae", 9, None, 5, 1, "POSITIVE", 1), ("zzz", 1, "keep", 1, 0, "NEUTRAL", 7)],
        "id string, rank_num int, title string, hot_count bigint, sentiment_score int, sentiment_label string, "
        "event_time bigint")
    recs = spark.createDataFrame(ARRIVALS, SCHEMA)
    out = merge_into(existing, recs)
    got = rows(out, "id", "title", "hot_count", "event_time")
    assert got == [("1efcae", None, 30, 1000), ("1efcaf", "Aa", 40, 4000), ("zzz", "keep", 1, 7)]
    assert rows(merge_into(out, recs)) == rows(out)


def test_title_rank_key(spark):
    out = upsert_by_title_rank(spark.createDataFrame(ARRIVALS, SCHEMA))
    assert rows(out, "title", "rank_num", "hot_count") == [("Aa", 1, 20), ("Aa", 2, 40), ("BB", 1, 30)]
