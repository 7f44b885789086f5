"""Column expressions built from native Spark functions and evaluated in the JVM."""
