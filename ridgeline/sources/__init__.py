"""sources of ridgeline."""
