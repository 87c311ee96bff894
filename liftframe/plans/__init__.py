"""End-to-end batch pipelines, from input tables or raw files to stored models and exports.

Every output has a fixed name in the output directory and is overwritten by the next run, so an
interrupted job can safely be rerun.
"""
