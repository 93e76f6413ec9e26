"""Publish reports as catalog tables for downstream systems and as CSV sheets for support staff."""
