"""Column expressions built only from native Spark functions, so evaluation stays in the JVM."""
