"""Predefined reports and job dry runs over a snapshot directory.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Functions that
write use a working copy of the snapshot, so the source directory is never modified.

Each ``<FUNCTION>_SQL`` constant is the equivalent DuckDB reference query over the same tables.
It is written for clarity, not speed, and the tests compare the two results.
"""
