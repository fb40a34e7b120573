"""Data quality checks and summaries for the operational tables, and a key audit for the fact table."""
