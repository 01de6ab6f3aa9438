"""Spark jobs that crawl a wiki, index it and answer questions over it.

``functions`` contains column expressions and ``operators`` contains DataFrame transformations.
``plans`` and ``streaming`` combine them into jobs that maintain the tables in a store, and
``queries`` runs all of them against a directory of Parquet tables.
"""

__version__ = "0.1.0"
