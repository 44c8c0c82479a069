"""Column expressions built from Spark SQL functions (JVM side, codegen'd)."""
