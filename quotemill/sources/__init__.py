"""Where price data comes from and goes to: the landing folder, Parquet tables, JDBC tables."""
