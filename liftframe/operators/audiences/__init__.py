"""Experiment audience analysis: reach, overlap and account linking."""
