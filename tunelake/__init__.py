"""A data lake and analytics library for the event logs of a music-streaming service."""

__version__ = "0.1.0"
