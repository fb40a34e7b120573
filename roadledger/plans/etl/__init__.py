"""Nightly ETL from the operational tables to the delivery fact table."""
