"""Readers for the ledger tables and for raw export files."""
