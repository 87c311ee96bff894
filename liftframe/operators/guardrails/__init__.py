"""Guardrail metrics that a treatment must not degrade, and bot traffic detection."""
