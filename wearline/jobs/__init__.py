"""Batch jobs and multi-stage workflows that take their input and output paths as arguments."""
