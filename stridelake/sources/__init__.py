"""Declared schemas, landed-table readers, document versions and the shared store."""
