"""Complete jobs. Each public job takes ``(spark, folder)`` where ``folder``
holds the input tables, and returns a DataFrame."""
