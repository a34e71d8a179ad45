"""operators of ridgeline."""
