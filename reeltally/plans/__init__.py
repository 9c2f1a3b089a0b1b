"""Runnable jobs that read tables from a directory, apply operators and return the result.

Every job takes ``(spark, data_dir)``. Jobs that write output also take ``output_dir``, which
defaults to a new directory under the session's checkpoint directory. Each module has a companion
``_sql`` module with equivalent DuckDB queries, against which the jobs are tested.
"""
