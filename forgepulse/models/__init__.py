"""Machine learning reports: forecasts, segments, scores and recommendations."""
