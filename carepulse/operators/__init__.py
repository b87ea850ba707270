"""Reusable relational building blocks: current discharge, stays, as-of pairing, trends, components."""
