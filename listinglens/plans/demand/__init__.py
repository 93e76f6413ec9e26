"""Demand reports: request volume by day, type, region and category."""
