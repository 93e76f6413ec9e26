"""Load reports: request volumes and peak request rates."""
