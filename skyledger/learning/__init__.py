"""Models fitted to the weather data. Each is saved as a small table and loaded for inference."""
