"""Readers and writers for newline-delimited JSON, versioned tables and the vault."""
