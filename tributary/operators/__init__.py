"""General dataflow operators over DataFrames."""
