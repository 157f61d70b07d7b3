"""Structured Streaming jobs.

Every job stores its checkpoint in its output directory and resumes from it when restarted with the same
directory. No job uses a watermark, so arbitrarily late rows are still processed.
"""
