"""Readers and writers: source tables, the versioned board store, staging
tables and published copies."""
