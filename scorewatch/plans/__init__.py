"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write tables also take ``out_dir``, the output workspace. The files in ``sql`` contain
equivalent DuckDB queries, and the tests compare the results of the two.
"""
