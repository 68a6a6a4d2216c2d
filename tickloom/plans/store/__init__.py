"""Batch plans that build and maintain bar tables."""
