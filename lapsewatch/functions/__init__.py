"""Column expressions that use only Spark built-in functions and are compatible with ANSI mode."""
