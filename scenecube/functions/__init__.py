"""Column expressions shared by the jobs."""

from scenecube.functions import geo, hashing, names

__all__ = ["geo", "hashing", "names"]
