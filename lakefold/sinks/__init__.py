"""Writers for species-partitioned Parquet datasets."""
