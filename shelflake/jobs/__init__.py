"""Batch jobs that move data through the lake."""
