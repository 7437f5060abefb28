"""Readers and writers for Parquet inputs, GBK CSV files, versioned tables and exports."""
