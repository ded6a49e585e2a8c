"""Column expressions for data cleaning, calendar attributes and monetary measures."""
