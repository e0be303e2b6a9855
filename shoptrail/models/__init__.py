"""Models trained on clickstream data: scoring, segmentation, forecasting and anomaly detection."""
