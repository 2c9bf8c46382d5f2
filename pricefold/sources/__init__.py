"""Where data comes from and goes to: landed lines, Parquet tables, JDBC."""
