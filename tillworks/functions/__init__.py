"""Column expressions: money, calendar, parsing and bitsets."""
