"""Report pages and KPIs."""
