"""Estimates and predictions: sketch-based approximate counts and distributed model training."""
