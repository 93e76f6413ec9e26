"""Approximate queries and sampling, each with a documented guarantee."""
