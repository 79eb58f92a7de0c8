"""Batch jobs and reports.

Each takes a SparkSession and ``data_dir``, the directory of input tables, and returns a DataFrame.
Jobs that write output also take ``output_dir``, a crawl folder, which defaults to a new folder in
the session's shared scratch space.

The ``*_sql`` modules define equivalent DuckDB queries, and the tests compare the results.
"""
