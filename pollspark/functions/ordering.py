"""Explicit row orders: frames have no order, so every tie is settled here."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def receipt_order() -> list[Column]:
    """Order in which delivered lines were received: time, file name, line."""
    return [F.col("recu_le").asc_nulls_last(), F.col("fichier").asc_nulls_last(),
            F.col("ligne").asc_nulls_last()]


def ranking_order(score: str = "score", name: str = "candidat") -> list[Column]:
    """Highest score first (NULL last), then name by code point, then receipt."""
    return [F.col(score).desc_nulls_last(), F.col(name).asc_nulls_last(), *receipt_order()]


def catalogue_order() -> list[Column]:
    """Catalogue order of policy measures: file name by code point, then line."""
    return [F.col("fichier").asc_nulls_last(), F.col("ligne").asc_nulls_last()]
