"""Reusable relational building blocks written as DataFrame transformations."""
