"""Extract calls and disruptions from real-time API responses."""
