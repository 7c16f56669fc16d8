"""Batch jobs. Each reads bank data from ``source``, publishes to ``output`` and returns a snapshot.

Rerunning a job with the same directories resumes where it stopped. A job's output can be the next
job's source; requests that already have a recorded outcome there are not reapplied.
"""
