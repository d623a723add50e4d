"""Writers for text lists, example shards and tables.

Each file or folder appears at its final path only once it is complete. To overwrite the output of
a previous run, write inside the `gistmill.storage.publishing.publishing` context.
"""
