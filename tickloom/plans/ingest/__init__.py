"""Ingestion plans: publish the exchange feed to topics and decode messages into typed trades."""
