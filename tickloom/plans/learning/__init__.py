"""Forecasting and clustering models trained on stored bars."""
