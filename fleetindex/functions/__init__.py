"""Column expressions used across the plans. All run inside the JVM."""
