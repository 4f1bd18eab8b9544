"""Intermediate tables in the cluster's shared folder."""

from quire.config import stored

__all__ = ["stored"]
