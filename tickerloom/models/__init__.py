"""Training, scoring and persistence for the linear, logistic and forest models."""
