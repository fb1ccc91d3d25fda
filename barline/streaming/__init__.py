"""Structured Streaming ingestion of landed deliveries."""
