"""Structured Streaming jobs over landed order lines and store API responses.

Every stream reads a landing folder with Spark's file source (new files are
picked up as they land), keeps its progress and state in a checkpoint folder,
and writes through an exactly-once sink, so a stop and restart neither loses nor
doubles rows.
"""
