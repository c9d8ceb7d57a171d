"""Structured Streaming jobs. Each processes the files that have landed since its last run, then stops.

Results are independent of arrival order and micro-batch boundaries, and replaying a batch is
idempotent. Arbitrarily late data is accepted, so no watermark could bound a state store. Any state
that grows with the data is therefore kept in tables instead.
"""
