"""Batch jobs that read and write the lake's tables."""
