"""Models trained on order history: anomaly detection, risk scoring, forecasting, segmentation and recommendations."""
