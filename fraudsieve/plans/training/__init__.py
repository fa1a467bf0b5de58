"""Training, tuning, comparing and promoting models."""
