"""hotfeed: a Spark-native engine for trending-topic sentiment feeds.

The package decodes JSON messages of a trending-topic feed (read from a
message log or from tables), quarantines what does not decode, scores
English and Chinese titles against a sentiment lexicon, cleans popularity
counts and timestamps, gives each entry a reproducible id and keeps a keyed
result table up to date by upsert.  Around that core it offers data-quality
reports over the log, time-series reports over the scored feed, and a few
learned models over human ratings.

Every step is a DataFrame transformation built from Spark's own functions,
so the same code serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
