"""Column expressions for field parsing, UTC time arithmetic and window bitmasks."""
