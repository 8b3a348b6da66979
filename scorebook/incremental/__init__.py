"""Incremental batch jobs that handle redelivered, late-arriving and out-of-order data."""
