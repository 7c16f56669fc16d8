"""Predefined queries: each takes a session and a bank's folder, and returns one DataFrame.

A query that runs a job publishes the job's snapshot to a new scratch folder and reads its result
from there, so the input folder is never modified. Where a query can be expressed in plain SQL, an
adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
