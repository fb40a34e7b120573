"""The star schema: its tables, dimensions, history and role views."""
