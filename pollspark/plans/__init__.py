"""End-to-end jobs: each reads the source tables from a folder, builds the
current typed tables and applies the operators. Every job takes
``(spark, root)`` plus optional parameters and returns a lazy DataFrame."""
