"""Scalar expression builders. Each takes and returns Spark SQL strings, so evaluation stays in the JVM."""
