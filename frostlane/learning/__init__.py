"""Prediction, forecasting, segmentation and anomaly detection models trained on warehouse data."""
