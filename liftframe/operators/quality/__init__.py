"""Data quality checks for a readout's assumptions, and consistency audits across feeds."""
