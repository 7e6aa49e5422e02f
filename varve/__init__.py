"""Build change history and reports from daily full loads with Spark."""

from varve.entities import Entity, Field, Registry
from varve.errors import VarveError
from varve.sources.lake import Lake

__all__ = ["Entity", "Field", "Lake", "Registry", "VarveError"]
