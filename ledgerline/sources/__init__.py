"""Reading and writing tables: Parquet folders, delimited text, catalog tables, versioned states."""
