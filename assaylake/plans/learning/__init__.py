"""Training, storing and evaluating models."""
