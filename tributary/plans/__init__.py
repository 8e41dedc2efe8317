"""End-to-end jobs built from the operators.

Each query function takes ``(spark, base)``, where ``base`` is a folder of
Parquet tables named after their contents, and returns a lazy DataFrame.
Functions ending in ``_job`` take input and output paths and write their
results, as a scheduled job would. ``*_SQL`` constants state the same result
in standard SQL over the same table names, for cross-checking.
"""
