"""regweave: company-registry documents and log-stream analytics on Apache Spark.

The library turns a set of related registry tables (companies, their change
history, staff, shareholders, branches, pledges and annual reports) into one
nested JSON document per company, and analyses message logs in batch or as
Structured Streaming queries.  Everything is expressed with DataFrames and
built-in column functions so that Catalyst and adaptive query execution plan
the work; Python runs only where a user hook asks for it.

Subpackages
-----------
sources    readers and writers: Parquet/text/JDBC tables, keyed stage files,
           dated snapshots, text exports
functions  column-level rules: scrubbing, MD5 keys, money parsing, dates,
           log-line fields, JSON documents
operators  table operators: nesting, dictionary decoding, deduplication,
           ranking, set operations, graph walks
plans      whole jobs over a folder of tables (registry stages, analytics)
streaming  stream sources and stateful stream jobs
"""

__version__ = "0.1.0"
