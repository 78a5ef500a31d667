"""Routing operators for stops, street networks, distances, route search and reporting."""
