"""Model loading, scoring and persistence."""
