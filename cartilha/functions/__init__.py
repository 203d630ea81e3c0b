"""Column expressions. All run in the JVM except those in ``matrices``."""
