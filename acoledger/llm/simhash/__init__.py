"""Near-duplicate detection with SimHash fingerprints."""
