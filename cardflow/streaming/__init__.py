"""Structured Streaming jobs over the transaction topic and landing folder."""
