"""Read landed files and archived tables, and store results."""
