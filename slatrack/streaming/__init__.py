"""Structured Streaming jobs over a landing folder of shipment-row files."""
