"""Native Spark column expressions for timestamps, strings and seeded random values."""
