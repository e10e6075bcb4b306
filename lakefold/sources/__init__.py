"""Readers: the Parquet lake, relational databases over JDBC, user SQL and genome manifests."""
