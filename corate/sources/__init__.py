"""Schema definitions and I/O for tables, CSV files and versioned folders."""
