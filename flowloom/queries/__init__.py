"""Built-in jobs over a directory of raw traffic tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``net_flows``, ``tunnel_flows``, ``flow_feed``, ``capture_files``, ``capture_lines``,
``session_files`` and ``net_sessions`` as ``<name>.parquet``; each job reads only the tables it needs. Any
output is written to a new directory under ``spark.checkpoint.dir``. To choose the output location, call the
job's underlying functions directly.
"""
