"""Models trained on warehouse data, each with training, scoring and holdout evaluation."""
