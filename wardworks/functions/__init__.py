"""Column expressions for cleaning and parsing. All use Spark's built-in functions and run in the JVM."""
