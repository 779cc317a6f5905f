"""Column-level functions (JVM-side expressions) and small numeric helpers."""
