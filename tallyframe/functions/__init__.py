"""Column-expression helpers. All run inside the JVM (no Python UDFs), so
they stay inside whole-stage code generation."""
