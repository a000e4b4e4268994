"""Incremental tables fed by streams or batch deliveries, with exactly-once processing of arbitrarily late data."""
