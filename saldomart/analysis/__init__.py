"""Cross-entry analyses: matching, reversal chains, grouping and sampling."""
