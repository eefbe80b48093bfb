"""Warehouse jobs: extracts, loads, load modes, audits and reports."""
