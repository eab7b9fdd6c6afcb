"""Readers with declared schemas, session-partitioned writers and the shared work folder."""

from lapdelta.sources.sinks import read_sessions, write_sessions
from lapdelta.sources.tables import RawTables, read_raw
from lapdelta.sources.workspace import fresh_dir, work_root

__all__ = ["RawTables", "fresh_dir", "read_raw", "read_sessions", "work_root", "write_sessions"]
