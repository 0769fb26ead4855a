"""Column expressions over feed cells and catalog records. Each takes column names and returns a Column."""
