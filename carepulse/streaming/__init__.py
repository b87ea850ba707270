"""Streaming jobs over feeds that land as daily files: counts, alerts, current tables and readmissions."""
