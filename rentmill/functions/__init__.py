"""Column expressions. All except the HTML parsers use only built-in Spark functions."""
