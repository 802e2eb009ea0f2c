"""Models trained on historical requests: resolution time, duplicate detection, demand forecasts and area clustering."""
