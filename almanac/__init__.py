"""Date-driven extraction and audited table publishing on Spark.

The library derives reporting calendars from scheduler run dates, pulls labelled
extracts from day-partitioned visit tables, profiles data frames to infer warehouse
column types from their values, moves data through CSV and JSON, and publishes each
batch to a latest-batch table, an append-only permanent table and a load log.
Everything is expressed with DataFrame and Spark SQL operations so Catalyst can push
filters to the scan and the work spreads across the cluster.
"""

__version__ = "0.1.0"
