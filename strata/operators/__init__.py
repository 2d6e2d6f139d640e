"""Relational, table-change, schema-evolution, catalog and history operators."""
