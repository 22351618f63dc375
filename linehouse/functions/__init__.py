"""Column expressions for timestamps, keys, prices and JSON values. All of them run in the JVM."""
