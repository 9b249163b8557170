"""General DataFrame operators, written so that no key or group has to fit in one task."""
