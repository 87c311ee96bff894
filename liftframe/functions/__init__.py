"""Column expressions and numerical routines that run on executors over aggregated data."""
