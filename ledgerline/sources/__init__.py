"""Reading the raw extracts with declared schemas, and writing versioned tables and files."""
