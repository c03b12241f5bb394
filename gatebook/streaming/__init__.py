"""Structured Streaming jobs.

Each job takes streaming DataFrames and a :class:`gatebook.streaming.runner.Destination`, processes all available
input, and returns its output table. When restarted with the same sink, it resumes from its checkpoint.
"""
