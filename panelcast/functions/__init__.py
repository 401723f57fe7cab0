"""Column builders: calendar labels, clipping, error metrics and distribution tails."""
