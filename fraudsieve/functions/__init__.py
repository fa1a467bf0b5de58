"""Column expressions using only Spark built-ins. Malformed strings yield null, not an error."""
