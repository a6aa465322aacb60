"""Recommendation, forecasting, scoring and segmentation models trained on logs and catalog data."""
