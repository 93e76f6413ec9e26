"""Load, demand and shop-exposure analytics for the request log of a shop-listing service."""

__version__ = "0.1.0"
