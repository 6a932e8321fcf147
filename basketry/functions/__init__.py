"""Column expressions: money, calendar, parsing and quality rules."""
