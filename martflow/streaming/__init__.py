"""Structured Streaming jobs of the warehouse, restartable from their checkpoints."""
