"""Structured Streaming jobs: image inbox registration and scoring, sensor
reading ingest and event-time sensor windows.

Every job reads a landing folder with a declared schema, keeps its progress
in a checkpoint folder (a restart re-reads nothing already committed) and
writes outputs that are idempotent per micro-batch, so a replayed batch
replaces its own output instead of adding copies.
"""
