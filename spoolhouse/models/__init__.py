"""Models that impute missing part attributes."""
