"""Column expressions: text stamps, suppression rules and narrative text."""
