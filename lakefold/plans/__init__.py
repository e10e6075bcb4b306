"""Jobs over the annotation lake. Each public job takes `(spark, lake_root, ...)` and returns a DataFrame."""
