"""Dashboard reports on listening activity and site health."""
