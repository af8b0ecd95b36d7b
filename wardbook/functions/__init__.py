"""Column expressions shared by the jobs."""

from wardbook.functions import scalar

__all__ = ["scalar"]
