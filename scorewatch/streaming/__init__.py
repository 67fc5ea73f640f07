"""Structured Streaming jobs. Each reads a source table as a file stream and incrementally updates its outputs.

By default a job processes the available files and returns its output table; with ``every_seconds`` it
keeps running. When restarted with the same ``out_dir``, it resumes without losing or duplicating rows.
Results do not depend on micro-batch boundaries.
"""
