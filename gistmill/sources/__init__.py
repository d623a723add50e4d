"""Readers for Parquet tables, directory trees, article XML, example shards and text lists."""
