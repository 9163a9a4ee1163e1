"""Column expressions that use only Spark built-ins and work in ANSI mode and in any time zone."""
