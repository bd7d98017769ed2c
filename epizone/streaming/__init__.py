"""Structured Streaming jobs over the case feed and the request feed.

Every job reads its input as a file stream, keeps its progress and state in a
checkpoint folder, and writes idempotently (file sinks, or one output folder per
micro-batch id), so a stopped job resumes without losing or repeating rows.
"""
