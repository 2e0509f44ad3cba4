"""Column expressions for tick arithmetic, path filtering and record parsing."""
