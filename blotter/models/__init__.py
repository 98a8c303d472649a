"""Forecasts and explanatory models."""
