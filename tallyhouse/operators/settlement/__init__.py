"""Settle a batch of requests in parallel, with the same result as sequential processing.

``screening`` runs the checks that need no balance, ``legs`` splits valid requests by account,
``account`` scans one account's legs, ``engine`` repeats the scans until they converge, and
``posting`` converts the result to table changes. ``requests`` composes these into operations.
"""
