"""Column expressions. All are made of built-in functions, so they run in the JVM."""
