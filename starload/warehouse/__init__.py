"""Idempotent, fault-tolerant writes to tables in the Spark catalog."""
