"""Batch jobs that read input, compose operators and publish output."""
