"""Logical plans of the star schema and its reporting views."""
