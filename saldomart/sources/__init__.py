"""Readers for full extracts, landed service pages and exported sheets."""
