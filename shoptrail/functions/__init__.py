"""Column expressions for event classification and reusable aggregations."""
