"""Audits that show support staff whether a shop appeared in users' results, and at what rank."""
