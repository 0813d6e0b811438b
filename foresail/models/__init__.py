"""Global models trained across many series or rows, and model persistence."""
