"""Column expressions for dirty input. All use only built-in Spark functions and never raise."""
