"""Reusable DataFrame transformations. They take no paths and persist nothing beyond the lifetime of a job."""
