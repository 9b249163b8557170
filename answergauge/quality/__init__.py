"""Data quality: source and model checks, source profiling, quarantine and monitoring."""
