"""Structured Streaming jobs: validation, running counts, hourly zone pickups, weather and permit merges.

Every job reads landed files as a file stream, keeps its progress in a
checkpoint folder, and writes with a sink that makes replays harmless: the
file sink's commit log, a whole-result overwrite, or a partition overwrite
keyed by the micro-batch id. A job stopped at any point and started again on
the same checkpoint neither loses nor repeats a row.
"""
