"""Unsupervised anomaly detection."""
