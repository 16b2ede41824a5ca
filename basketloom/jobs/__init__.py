"""Job entry points that take paths and settings and write their results to files."""
