"""Batch jobs: each reads from input locations and writes to an output location."""
