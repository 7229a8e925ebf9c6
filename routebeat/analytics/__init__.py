"""Analytical queries over the warehouse tables, used by the dashboard and the report."""
