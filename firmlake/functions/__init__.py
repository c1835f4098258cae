"""Column expressions for type casting, company ids, names and dates."""
