"""Log and catalog quality checks for malformed, missing, late, unmatched or identifying data."""
