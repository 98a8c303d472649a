"""Column expressions. They are all native, so no row passes through Python."""
