"""Schema definitions and I/O for tables, documents and intermediate results."""
