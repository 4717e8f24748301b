"""Column expressions for text, dates and search patterns. All of them run inside the JVM."""
