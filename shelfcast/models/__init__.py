"""Gradient-boosted tree demand model: feature encoding, training and hyperparameter tuning."""
