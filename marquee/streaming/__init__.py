"""Structured Streaming jobs. Each stores its checkpoint next to its tables and resumes with exactly-once semantics.

The jobs set no watermarks, because late rows must never be dropped. State is kept in the output tables rather than
in Spark's state store.
"""
