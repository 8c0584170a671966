"""I/O for source tables, CSV files, versioned tables and scratch space."""
