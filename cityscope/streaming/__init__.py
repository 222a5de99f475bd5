"""Structured Streaming jobs: incremental ingestion and streaming reports.

Every job takes a source folder, a destination and a checkpoint folder, and
runs with ``trigger(availableNow=True)`` by default: it takes every file that
has landed since the last run, in bounded micro-batches, and stops. Running
it again resumes from the checkpoint, so no file is taken twice.
"""
