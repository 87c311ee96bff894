"""User and experiment models: scoring, clustering and covariate-adjusted treatment effects."""
