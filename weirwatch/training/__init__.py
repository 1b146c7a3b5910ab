"""Model trainers and the jobs that evaluate and save the trained models."""
