"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each query is self-contained: it gets an empty storage root in the shared checkpoint directory and builds what it needs
there. To persist models between runs, call ``corate.jobs`` and ``corate.streaming`` with your own storage root.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
