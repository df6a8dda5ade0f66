"""Column expressions composed of built-in Spark functions, all independent of the session time zone."""
