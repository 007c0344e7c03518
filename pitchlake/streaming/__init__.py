"""Structured Streaming jobs: newly landed files and API answers, merged into
the warehouse with restart-safe, order-independent micro-batches."""
