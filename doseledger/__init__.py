"""Load, cleanse, maintain and analyse a vaccination register with PySpark."""

from doseledger.plans.register import Register
from doseledger.sources.tables import Warehouse

__all__ = ["Register", "Warehouse"]
