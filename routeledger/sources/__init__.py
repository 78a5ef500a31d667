"""I/O for input feeds, output tables and intermediate results."""
