"""Spark analytics for shopper behavior on social shopping sites.

The package turns one flat behavior record (user, item and engagement fields) into
windowed item popularity and behavior counts, a day-partitioned warehouse with daily
user and category summaries, an item-to-category dimension, and the answers a live
dashboard asks for.  Every job is a lazy DataFrame plan; nothing is collected to the
driver.

Layout:

* ``functions`` - column expressions shared by every job (parsing, scoring, text).
* ``sources``   - readers: the event topic, landed CSV lines, the raw layer.
* ``sinks``     - writers: the idempotent changelog sink and table refreshes.
* ``operators`` - DataFrame -> DataFrame transforms (metrics, warehouse, dimension,
  serving queries, changelog compaction).
* ``streaming`` - Structured Streaming jobs over the event topic.
* ``plans``     - runnable jobs, one function per named query, each taking
  ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
