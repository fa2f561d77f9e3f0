"""Column expressions shared by the operators: parsing, trimming and ordering."""
from panelflow.functions.parse import (
    finite_double,
    iso_instant,
    json_members,
    strict_double,
    strict_int,
)
from panelflow.functions.order import version_order

__all__ = [
    "finite_double", "iso_instant", "json_members", "strict_double", "strict_int",
    "version_order",
]
