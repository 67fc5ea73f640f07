"""Training, persistence, scoring and explainability for propensity models."""
