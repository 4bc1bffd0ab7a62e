"""Readers and writers: table folders, the interaction topic and run folders."""

from feedweave.sources.runs import read_latest_run, write_run
from feedweave.sources.tables import read_table

__all__ = ["read_latest_run", "write_run", "read_table"
           ]
