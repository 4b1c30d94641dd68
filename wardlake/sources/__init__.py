"""I/O for tables, the object store and the origins that serve archives."""
