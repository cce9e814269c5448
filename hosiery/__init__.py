"""Retail sales analytics for a sock shop, built on Spark.

The shop buys socks from suppliers and sells them to customers. Its traffic
arrives as message topics: sale events (JSON), change events of the supplier
and sock tables, and the purchasing app's schema-tagged sock and purchase
messages. This package turns those messages into typed rows, keeps revenue,
expense and profit figures per sock, type, supplier and time window, answers
the shop's reporting questions, and maintains the answers as upserted tables,
in batch replays and in Structured Streaming jobs alike.

Subpackages:

* ``sources``   - read landed or live topics, validate and unwrap messages
* ``functions`` - column expressions: sale measures, JSON type checks, number text
* ``operators`` - reusable DataFrame operators (latest row per key, running
  scans, tumbling windows, band joins, ordered string aggregation, histories)
* ``plans``     - the named reports, each a function of (spark, data_dir)
* ``sinks``     - versioned Parquet tables with keyed upserts, message writers
* ``streaming`` - continuous jobs that keep the tables current
"""

__version__ = "0.1.0"
