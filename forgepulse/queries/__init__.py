"""Entry points for running each job and report on a snapshot folder as ``query(spark, folder)``.

Queries are thin wrappers that pass snapshot data to library code. Writes go to a new workspace in the
session's shared scratch folder, so the snapshot is never modified. Dates and other parameters are
keyword arguments whose defaults suit a snapshot of the first quarter of 2025.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a
straightforward DuckDB reference implementation, and the tests compare the two results.
"""
