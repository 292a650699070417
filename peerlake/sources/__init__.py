"""I/O for input tables, versioned outputs, delimited text and scratch tables."""
