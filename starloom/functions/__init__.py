"""Column expressions shared across the library. All use Spark built-in functions, with no Python UDFs."""
