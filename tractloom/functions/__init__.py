"""Column expressions. Each takes column names and runs inside the JVM."""
