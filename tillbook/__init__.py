"""Sales and stock analytics for a retail chain, built on PySpark."""

from tillbook.model import FULL, LITE, Tables
from tillbook.session import build_session, local_session
from tillbook.sources.extracts import read_extracts
from tillbook.sources.warehouse import Warehouse

__all__ = [
    "FULL",
    "LITE",
    "Tables",
    "Warehouse",
    "build_session",
    "local_session",
    "read_extracts",
]
