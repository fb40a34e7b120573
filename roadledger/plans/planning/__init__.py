"""Planning: reproducible assignments, serial codes, the route network, timetables and maintenance plans."""
