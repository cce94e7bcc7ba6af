"""Prediction and clustering models trained on the fact table."""
