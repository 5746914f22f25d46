"""Demand forecasts, anomaly detection and late-delivery risk."""
