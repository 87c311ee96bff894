"""Statistical tests of conversion and the resulting ship decisions."""
