"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive.

The source revises values months later, so the jobs use no watermarks and never drop late data.
Each job returns its running query. Restart a job with the same ``root`` to resume from its checkpoint.
"""
