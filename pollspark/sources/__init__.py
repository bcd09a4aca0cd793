"""Reading the source tables and writing exports."""

from pollspark.sources.tables import read_table, read_csv_table, read_delivery_stream

__all__ = ["read_table", "read_csv_table", "read_delivery_stream",
           ]
