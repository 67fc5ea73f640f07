"""Helpers for building Spark SQL expressions.

They take and return SQL strings, which Spark parses in a single call. Building the same expressions with the
Column API for 33 features takes longer than executing them on a small table.
"""
