"""Operational reports on the fleet, drivers, routes and deliveries, and the job that publishes them."""
