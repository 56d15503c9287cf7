"""Connected components and stored intermediate tables, shared with the ledger reports."""

from kharcha.operators.links import component_roots, stored

__all__ = ["component_roots", "stored"]
