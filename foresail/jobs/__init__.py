"""Batch jobs. Each validates its settings, runs operators and models, and writes the result."""
