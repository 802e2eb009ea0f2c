"""Service request analyses. Each function takes current requests, or their history, and returns a DataFrame."""
