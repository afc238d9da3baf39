"""cinerank: a Spark-native film recommendation analytics library.

The library turns a film catalogue, a rating log, a tag log, delivered text
files and an application log into popularity statistics, per-genre rankings,
collaborative-filtering and content-based recommendations, and real-time
recommendation lists that refresh as ratings arrive on a stream.

Layout:
  sources/    reading and writing tables, parsing delimited deliveries and log lines
  functions/  reusable column expressions (trimming, typed parsing, months, vectors)
  operators/  DataFrame -> DataFrame building blocks (statistics, catalogue, CF, content, real-time)
  streaming/  Structured Streaming jobs over the application log
  plans/      runnable jobs taking (spark, tables_dir) that read the stored tables and publish results
"""

__version__ = "0.1.0"
