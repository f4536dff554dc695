"""faregate: a PySpark batch engine for loading and checking city taxi data.

It lands monthly trip files, hourly weather documents, a zone lookup, permitted
events and points of interest; loads them into day-partitioned raw tables with
reruns that are safe; tests every row against declarative quality rules; sends
failing rows with their reasons and full content to one quarantine table; and
offers the exploration and reporting queries a data team runs over those tables.

Everything is expressed with DataFrame operations so that Catalyst can push
filters to the Parquet scans, prune columns and plan the shuffles.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
