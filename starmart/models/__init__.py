"""Warehouse tables defined as queries over source tables. This package does not publish them."""

from starmart.models.star import (
    DIMENSION_CHAINS,
    DIMENSIONS,
    FACTS,
    STAR_TABLES,
    GeneratedStar,
    NaturalStar,
    Star,
)

__all__ = [
    "DIMENSIONS",
    "DIMENSION_CHAINS",
    "FACTS",
    "STAR_TABLES",
    "GeneratedStar",
    "NaturalStar",
    "Star",
]
