"""Read-only reports on extraction runs, raw data and the brewery directory."""
