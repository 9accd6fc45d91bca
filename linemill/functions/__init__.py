"""Column expressions. All are composed of built-in functions and run in the JVM."""
