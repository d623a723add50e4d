"""Column-to-column functions. All are built-in Spark expressions and run in the JVM."""
