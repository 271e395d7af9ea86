"""Forecasting models: features, training, scoring and evaluation."""
