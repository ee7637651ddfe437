"""Reports over the scored feed: per title, per hour, per day, per source.

All of them start from valid records with each log position once
(``enriched_records`` / ``valid_records``), place a record by its log
timestamp in UTC, and aggregate with Spark's grouped aggregations, which
pre-reduce on the map side before the exchange, so a hot title or a busy
hour does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotfeed.functions.normalize import DEFAULT_NOW_MS, clock_fallback
from hotfeed.functions.sentiment import (NEGATIVE, NEGATIVE_CHINESE, NEGATIVE_ENGLISH, NEUTRAL, POSITIVE,
                                         POSITIVE_CHINESE, POSITIVE_ENGLISH)
from hotfeed.functions.text import IDEOGRAPH_CLASS, english_tokens, has_ascii_letter, has_ideograph
from hotfeed.functions.timeutil import utc_day, utc_floor
from hotfeed.operators.series import series_lag, time_bucket
from hotfeed.operators.upsert import upsert_by_id
from hotfeed.plans.core import enriched_records, valid_records
from hotfeed.session import checkpoint_root

# Width of the time slices ordered per-title scans are split into.
SERIES_BUCKET_SECONDS = 3600
SESSION_GAP_SECONDS = 30 * 60


def _records(spark, folder, now_ms=DEFAULT_NOW_MS, extra=("timestamp",)):
    return enriched_records(spark, folder, now_ms, extra=extra)


# -- lexicon and validation ---------------------------------------------------

def lexicon_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How often each built-in lexicon word fires across the feed's titles.

    Each title is cut into tokens once; only the lexicon words it contains
    are exploded, each with its hit count in that record (every token
    occurrence for English words, once for Chinese words), and one grouped
    aggregation sums them.  The fixed list of 30 words is joined in so that
    words that never fire report zeros.
    """
    v = valid_records(spark, folder)
    english = list(POSITIVE_ENGLISH + NEGATIVE_ENGLISH)
    chinese = list(POSITIVE_CHINESE + NEGATIVE_CHINESE)
    t = F.coalesce(F.col("title"), F.lit(""))
    found = F.filter(english_tokens("title"), lambda x: x.isin(english))
    en = F.transform(F.array_distinct(found),
                     lambda w: F.struct(w.alias("word"), F.size(F.filter(found, lambda x: x == w)).alias("n")))
    zh = F.transform(F.filter(F.array(*[F.lit(w) for w in chinese]), lambda w: F.instr(t, w) > 0),
                     lambda w: F.struct(w.alias("word"), F.lit(1).alias("n")))
    per_word = v.select(F.explode(F.concat(en, zh)).alias("_h")).groupBy(F.col("_h.word").alias("word")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("_h.n").cast("bigint").alias("hits"))
    words = ([(w, "positive") for w in POSITIVE_ENGLISH] + [(w, "negative") for w in NEGATIVE_ENGLISH]
             + [(w, "positive") for w in POSITIVE_CHINESE] + [(w, "negative") for w in NEGATIVE_CHINESE])
    lexicon = spark.createDataFrame(words, "word string, polarity string")
    return lexicon.join(per_word, "word", "left").select(
        "word", "polarity", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))


def rank_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: records with rank 0, with a rank in 1-50, and with any other rank."""
    v = valid_records(spark, folder)
    r = F.col("rank")
    return v.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(r == 0).alias("rank_zero"),
        F.count_if(r.between(1, 50)).alias("in_range"),
        F.count_if((r != 0) & ~r.between(1, 50)).alias("out_of_range"))


def event_time_fallback_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: records taking the clock and records whose time looks like milliseconds."""
    v = valid_records(spark, folder)
    return v.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(clock_fallback("first_crawled")).alias("clock_fallback"),
        F.count_if(F.col("first_crawled") >= 100_000_000_000).alias("likely_millis"))


def script_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: titles that are Chinese only, Latin only, mixed, or neither."""
    v = valid_records(spark, folder, extra=("timestamp",))
    cjk, latin = has_ideograph("title"), has_ascii_letter("title")
    return v.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(cjk & ~latin).alias("cjk"),
        F.count_if(latin & ~cjk).alias("latin"), F.count_if(cjk & latin).alias("mixed"),
        F.count_if(~cjk & ~latin).alias("neither"))


# -- vocabulary ------------------------------------------------------------------

def _term_counts(terms_per_record: DataFrame, out: str) -> DataFrame:
    """Occurrences and records per term from one array column ``_terms`` per record.

    In a record's sorted terms, the first of each run of equal ones counts the record.
    """
    flagged = F.transform("_terms", lambda term, i: F.struct(
        term.alias(out), (~F.equal_null(term, F.get("_terms", i - 1))).cast("int").alias("first")))
    return terms_per_record.select(F.array_sort("_terms").alias("_terms")).select(F.explode(flagged).alias("_t")) \
        .groupBy(F.col("_t")[out].alias(out)).agg(F.count(F.lit(1)).alias("occurrences"), F.sum("_t.first").alias("records"))


def english_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of English tokens in titles: total occurrences and records."""
    v = valid_records(spark, folder).where(F.col("title").isNotNull())
    return _term_counts(v.select(english_tokens("title").alias("_terms")), "token")


def cjk_bigrams(title: str = "title"):
    """Overlapping pairs of adjacent ideographic characters of a title."""
    pattern = f"(?=({IDEOGRAPH_CLASS}{IDEOGRAPH_CLASS}))"
    return F.regexp_extract_all(F.coalesce(F.col(title), F.lit("")), F.lit(pattern), 1)


def cjk_bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of adjacent ideographic character pairs in titles."""
    v = valid_records(spark, folder).where(F.col("title").isNotNull())
    return _term_counts(v.select(cjk_bigrams().alias("_terms")), "bigram")


# -- time series -------------------------------------------------------------------

def sentiment_per_minute(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Records and popularity per one-minute tumbling window and label."""
    r = _records(spark, folder, now_ms)
    ws = utc_floor("timestamp", 60)
    return (r.groupBy(ws.alias("window_start"), "sentiment_label")
            .agg(F.count(F.lit(1)).alias("records"), F.try_sum("hot_count").alias("hot_count_sum"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).alias("window_end"),
                    "sentiment_label", "records", "hot_count_sum"))


def sliding_positive_share(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS,
                           length_minutes: int = 10) -> DataFrame:
    """Share of positive and negative records in 10-minute windows advanced every minute.

    Records are first reduced to per-minute counts; each minute then feeds
    the windows that start in the ``length_minutes`` minutes up to it.  The
    fan-out happens on the small per-minute table, not on the records.
    """
    r = _records(spark, folder, now_ms)
    per_minute = r.groupBy(utc_floor("timestamp", 60).alias("_m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment_label") == POSITIVE).alias("p"),
        F.count_if(F.col("sentiment_label") == NEGATIVE).alias("q"))
    fanned = per_minute.select(
        F.explode(F.sequence(F.lit(0), F.lit(length_minutes - 1))).alias("_k"), "_m", "n", "p", "q")
    starts = fanned.select((F.col("_m") - F.make_interval(mins=F.col("_k"))).alias("window_start"), "n", "p", "q")
    agg = starts.groupBy("window_start").agg(F.sum("n").alias("records"), F.sum("p").alias("positive"),
                                             F.sum("q").alias("negative"))
    return agg.select("window_start", "records", "positive", "negative",
                      (F.col("positive") / F.col("records")).alias("positive_share"),
                      (F.col("negative") / F.col("records")).alias("negative_share"))


def sentiment_by_source_day(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Daily sentiment mix per crawler source, with each label's share."""
    r = _records(spark, folder, now_ms, extra=("timestamp", "source"))
    counts = r.groupBy(utc_day("timestamp").alias("day"), "source", "sentiment_label").agg(
        F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("day", "source"))
    return counts.select("day", "source", "sentiment_label", "records", (F.col("records") / total).alias("share"))


def heat_by_label_hour(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Hourly popularity split by sentiment label: 0 where a label has no records, null where a sum exceeds 64 bits."""
    r = _records(spark, folder, now_ms)
    lab, hc = F.col("sentiment_label"), F.col("hot_count")

    def part(name):
        return F.try_sum(F.when(lab == name, hc).otherwise(0))

    return r.groupBy(utc_floor("timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.try_sum(hc).alias("heat_total"),
        part(POSITIVE).alias("heat_positive"), part(NEUTRAL).alias("heat_neutral"),
        part(NEGATIVE).alias("heat_negative"))


def _top_per_group(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)


def top_titles_per_hour(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS, k: int = 10) -> DataFrame:
    """The k hottest titles of each UTC hour by peak cleaned popularity."""
    r = _records(spark, folder, now_ms).where(F.col("title").isNotNull())
    per = r.groupBy(utc_floor("timestamp", 3600).alias("hour_start"), "title").agg(
        F.max("hot_count").alias("max_hot_count"), F.count(F.lit(1)).alias("records"))
    top = _top_per_group(per, ["hour_start"], [F.desc("max_hot_count"), F.desc("records"), F.asc("title")], k)
    return top.select("hour_start", F.col("pos").cast("int").alias("pos"), "title", "max_hot_count", "records")


def daily_top_negative(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS, k: int = 5) -> DataFrame:
    """Each UTC day's k hottest negative titles."""
    r = _records(spark, folder, now_ms).where(F.col("title").isNotNull() & (F.col("sentiment_label") == NEGATIVE))
    per = r.groupBy(utc_day("timestamp").alias("day"), "title").agg(F.max("hot_count").alias("max_hot_count"))
    top = _top_per_group(per, ["day"], [F.desc("max_hot_count"), F.asc("title")], k)
    return top.select("day", F.col("pos").cast("int").alias("pos"), "title", "max_hot_count")


# -- topics over time ------------------------------------------------------------------

def topic_lifetime(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """First and last sighting, sightings, best rank and peak popularity per title."""
    r = _records(spark, folder, now_ms).where(F.col("title").isNotNull())
    listed = F.when(F.col("rank") >= 1, F.col("rank"))
    return r.groupBy("title").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("records"), F.min(listed).alias("best_rank"),
        F.max("hot_count").alias("peak_hot_count"), F.count_distinct(listed).alias("ranks_held"))


def time_to_top(spark: SparkSession, folder: str) -> DataFrame:
    """For titles that reached rank 1: first sighting, first rank-1 sighting, seconds between."""
    v = valid_records(spark, folder, extra=("timestamp",)).where(F.col("title").isNotNull())
    agg = v.groupBy("title").agg(F.min("timestamp").alias("first_seen"),
                                 F.min(F.when(F.col("rank") == 1, F.col("timestamp"))).alias("first_top"))
    micros = F.unix_micros("first_top") - F.unix_micros("first_seen")
    return agg.where(F.col("first_top").isNotNull()).select(
        "title", "first_seen", "first_top", F.floor(micros / 1_000_000).cast("bigint").alias("seconds_to_top"))


def rank_one_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the titles seen at rank 1: how often, from when to when, by how many sources.

    Columns: day, title, records (rank-1 records that day), first_top and
    last_top (their earliest and latest timestamps), sources (distinct
    crawler sources, a null source counting as one).
    """
    v = valid_records(spark, folder, extra=("timestamp",)).where(
        F.col("title").isNotNull() & (F.col("rank") == 1))
    return v.groupBy(utc_day("timestamp").alias("day"), "title").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_top"),
        F.max("timestamp").alias("last_top"),
        (F.count_distinct("source") + F.max(F.col("source").isNull().cast("int"))).alias("sources"))


def rank_moves(spark: SparkSession, folder: str, bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Rank changes of each (source, title) series in time order."""
    v = valid_records(spark, folder, extra=("timestamp",)).where(F.col("title").isNotNull())
    v = v.select("partition", "offset", "source", "title", F.col("timestamp").alias("ts"), "rank")
    lagged = series_lag(v, ["source", "title"], ["ts", "partition", "offset"],
                        time_bucket("ts", bucket_seconds), ["rank"])
    moved = lagged.where(F.col("prev_rank").isNotNull() & (F.col("prev_rank") != F.col("rank")))
    return moved.select("partition", "offset", "source", "title", "ts", "prev_rank", "rank")


def hot_count_spikes(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS, factor: int = 3,
                     bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Records whose cleaned popularity is at least ``factor`` times the title's previous one."""
    r = _records(spark, folder, now_ms).where(F.col("title").isNotNull())
    r = r.select("partition", "offset", "title", F.col("timestamp").alias("ts"), "hot_count")
    lagged = series_lag(r, ["title"], ["ts", "partition", "offset"], time_bucket("ts", bucket_seconds),
                        ["hot_count"])
    prev = F.col("prev_hot_count")
    spikes = lagged.where((prev > 0) & (F.col("hot_count") >= prev.cast("decimal(20,0)") * factor))
    return spikes.select("partition", "offset", "title", "ts", "prev_hot_count", "hot_count",
                         (F.col("hot_count") / prev).alias("ratio"))


def session_runs_per_title(spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS,
                           bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Sessions of continuous presence of each title, split by gaps over ``gap_seconds``.

    Sessions are first built inside each (title, time bucket), which splits
    hot titles over tasks, and reduced to one row each.  These rows are more
    than the gap apart or in different buckets, so a title has few of them
    however many records it has; those that touch are merged per title.
    """
    v = valid_records(spark, folder, extra=("timestamp",)).where(F.col("title").isNotNull())
    v = v.select("title", time_bucket("timestamp", bucket_seconds).alias("bucket"), F.col("timestamp").alias("session_start"),
                 F.col("timestamp").alias("session_end"), F.lit(1).cast("bigint").alias("records"))
    local = _joined_runs(v, ["title", "bucket"], gap_seconds)
    return _joined_runs(local, ["title"], gap_seconds).select("title", "session_start", "session_end", "records")


def _joined_runs(runs: DataFrame, key: list[str], gap_seconds: int) -> DataFrame:
    """Merge runs (session_start, session_end, records) of a key that are at most ``gap_seconds`` apart.

    Runs of a key must not overlap, except that single records may share a time.
    """
    w = Window.partitionBy(*key).orderBy("session_start", "session_end")
    gap = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(w))
    marked = runs.withColumn("_new", F.coalesce(gap > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*key, "_run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("records").alias("records")).drop("_run")


# -- result-table reports -------------------------------------------------------------------

def results_label_summary(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Ids, popularity and null titles per sentiment label of the upserted table."""
    from hotfeed.plans.core import enrich_items_job
    table = upsert_by_id(enrich_items_job(spark, folder, now_ms))
    return table.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).alias("ids"), F.try_sum("hot_count").cast("bigint").alias("hot_count_sum"),
        F.max("hot_count").alias("max_hot_count"), F.count_if(F.col("title").isNull()).alias("null_titles"))


def id_skew_top(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS, k: int = 20) -> DataFrame:
    """The k ids with the most arrivals and their share of all arrivals.

    The total is a one-row scalar subquery; the top-k is a sort with limit,
    which Spark runs as a per-partition top-k and a final merge.
    """
    checkpoint_root(spark)
    per_id = enriched_records(spark, folder, now_ms).groupBy("id").agg(F.count(F.lit(1)).alias("arrivals")).checkpoint()
    total = per_id.select(F.sum("arrivals")).scalar()
    top = per_id.orderBy(F.desc("arrivals"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("arrivals"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "id", "arrivals",
                      (F.col("arrivals") / total).alias("share"))


def title_drift_ids(spark: SparkSession, folder: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Ids whose kept first title differs from the title of their last arrival."""
    r = enriched_records(spark, folder, now_ms)
    seq = F.struct("offset", "partition")
    agg = r.groupBy("id").agg(F.min_by(F.struct("title"), seq).alias("_f"),
                              F.max_by(F.struct("title"), seq).alias("_l"),
                              F.count(F.lit(1)).alias("arrivals"))
    out = agg.select("id", F.col("_f.title").alias("first_title"), F.col("_l.title").alias("last_title"),
                     "arrivals")
    return out.where(~F.col("first_title").eqNullSafe(F.col("last_title")))
