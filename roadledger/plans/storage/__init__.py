"""Storage jobs for the operational tables: migration, cold backups and clustering for report queries."""
