"""Models trained on event data: scoring, clustering, forecasting and recommendations."""
