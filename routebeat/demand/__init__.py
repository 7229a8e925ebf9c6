"""Demand model: features and label, training, run tracking and inference."""
