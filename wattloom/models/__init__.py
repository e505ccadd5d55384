"""Models fitted to meter history: forecasts, baselines, thresholds, load shapes and device types."""
