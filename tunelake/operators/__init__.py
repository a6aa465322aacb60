"""Reusable DataFrame transformations that tolerate skew, e.g. one key with a third of the rows."""
