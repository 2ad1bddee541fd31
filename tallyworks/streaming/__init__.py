"""Structured Streaming jobs that update tables incrementally.

Each job keeps its tables and its checkpoint in a single folder, so the two stay in sync. When
restarted on that folder, it resumes with exactly-once semantics. No job sets a watermark: sales,
claims and duplicate keys are processed no matter how late they arrive.
"""
