"""Structured Streaming jobs that share their logic with the batch jobs and resume from checkpoints."""
