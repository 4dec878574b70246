"""Structured Streaming jobs. Each maintains one table and resumes from a checkpoint.

No job uses a watermark: uploads can arrive weeks late, and late records must not be dropped.
"""
