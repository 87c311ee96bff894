"""Revenue comparisons between arms, from differences in means to methods for skewed data."""
