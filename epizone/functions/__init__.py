"""Column expressions: parsing, rates, bands, guarded statistics and record rendering."""
