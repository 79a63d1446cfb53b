"""Anomaly detection and forecasting models: features, training, persistence and evaluation."""
