"""Storage I/O for the landing folder, extracts and the warehouse."""
