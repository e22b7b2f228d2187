"""Spark pipelines for Medicare accountable care organization (ACO) benchmarks, savings and risk."""

from acoledger.plans.ledger import Ledger
from acoledger.sources.lookups import Lookups, read_lookups
from acoledger.sources.raw import RawTables

__all__ = ["Ledger", "Lookups", "RawTables", "read_lookups"]
