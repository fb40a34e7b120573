"""Table I/O: source systems, versioned stores with atomic commits, archives and file layouts."""
