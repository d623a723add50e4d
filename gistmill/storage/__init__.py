"""Shared storage utilities for managing intermediate data and publishing output."""
