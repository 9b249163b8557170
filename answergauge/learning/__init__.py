"""Statistical corrections and machine learning models that add context to the headline metrics."""
