"""lakefold: turn normalised genome-annotation tables into wide, species-partitioned Parquet datasets on Spark.

The core folds lookup tables into sets of values per key and attaches them to main rows. On top of it sit the
gene, transcript and translation exports, the catalogue of genomes that drives them, and checks and reports over
the same tables. Everything is expressed with DataFrame operations so that Catalyst plans the work.
"""
