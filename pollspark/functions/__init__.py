"""Column expressions shared by the operators."""

from pollspark.functions.numbers import parse_decimal, sample_weight, weighted_mean
from pollspark.functions.names import add_canonical_name, fold_name
from pollspark.functions.ordering import ranking_order, receipt_order, catalogue_order

__all__ = ["parse_decimal", "sample_weight", "weighted_mean", "add_canonical_name",
           "fold_name", "ranking_order", "receipt_order", "catalogue_order",
           ]
