"""Analytics over database change streams, on Spark.

Table snapshots and row changes become a log of JSON change events; the log is
decoded into typed rows, aggregated into running views (plays per genre,
listening time per user, an artist ranking) and published to the console or
to a document collection that can be scanned and watched.
"""
