"""Column expressions for JSON values, date keys and cricket scoring rules."""
