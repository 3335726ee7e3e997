"""Models that impute missing directory data, trained and applied with Spark."""
