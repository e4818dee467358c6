"""Structured Streaming jobs over the stock ledger and incoming batches."""
