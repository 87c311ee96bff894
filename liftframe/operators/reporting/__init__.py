"""Tables and documents for experiment dashboards."""
