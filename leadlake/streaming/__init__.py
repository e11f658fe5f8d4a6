"""Structured Streaming versions of the ingest and monitoring jobs.

Every job reads landed export files as a stream, keeps its progress and
state in a checkpoint folder, and writes through an idempotent sink, so a
stopped job resumes where it stopped without losing or repeating rows.
"""
