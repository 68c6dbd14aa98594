"""Native column expressions (no Python UDFs). Like Spark's built-ins, they accept columns or column names."""
