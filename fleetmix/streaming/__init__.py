"""Structured Streaming jobs that keep stored tables up to date.

Records and revisions are accepted however late they arrive, so there are no watermarks. Each job
stores its checkpoint alongside its table and resumes from it with exactly-once semantics.
"""
