"""Structured Streaming jobs.

Events can arrive days late and clocks can run hours ahead, so no job uses a watermark. State is
stored in tables instead: each micro-batch appends its changes and readers merge them with the
existing rows, which avoids unbounded state on the executors.
"""
