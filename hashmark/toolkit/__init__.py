"""Domain-independent Spark utilities, such as skew-resistant joins, size checks and scratch storage."""
