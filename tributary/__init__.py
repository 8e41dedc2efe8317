"""Batch and streaming analytics on Spark DataFrames.

The package is a library of plain functions from DataFrames to DataFrames:

* ``sources`` and ``sinks`` read and write delimited text, Parquet tables and
  formatted reports;
* ``functions`` holds column expressions (log parsing, tokenizing, strict date
  parsing, text rendering);
* ``operators`` holds the general dataflow operators (joins, co-groups,
  aggregates, ranking, partitioning, iteration, Python callables);
* ``plans`` holds the end-to-end jobs built from them (access-log analysis,
  itemset mining, triangle enumeration, order and web-log reports);
* ``streaming`` holds the Structured Streaming versions of the log jobs.
"""

__version__ = "0.1.0"
