"""Segmentation, forecasting, prediction and recommendation models trained on the fact tables."""
