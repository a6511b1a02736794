"""Column expressions: text parsing, batch labels, divisions and the roster document."""
