"""Column expression helpers. They take column names or SQL strings and are evaluated entirely in the JVM."""
