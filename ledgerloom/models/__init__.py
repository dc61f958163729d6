"""Models trained on the bank's tables: routing, ratings, scoring, segmentation, forecasting and anomaly detection."""
