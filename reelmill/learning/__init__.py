"""Estimation, forecasting, segmentation and recommendation models trained on creators' posts."""
