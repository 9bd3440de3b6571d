"""Readers and writers: dictionary tables, CSV exports and the versioned vector collection."""
