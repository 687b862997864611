"""Column expressions for raw value parsing, epoch timestamps, run windows and business rules."""
