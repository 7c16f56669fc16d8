"""Structured Streaming jobs for rules, reports and settlement on live feeds.

Each function takes streaming DataFrames and a :class:`~tallyhouse.Run`, and returns a writer for
the caller to configure with a trigger and start. Processing is exactly-once across restarts of the
same run, and the final tables do not depend on micro-batch boundaries.
"""
