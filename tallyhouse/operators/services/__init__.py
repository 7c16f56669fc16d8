"""Back-office requests: blocks, loans, cashback, estates and status changes.

Each module has a validation step that checks requests independently, and an operation that returns
the batch's changes. ``replay`` settles all of these, plus money requests, in a single global order.
"""
