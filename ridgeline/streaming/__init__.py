"""streaming of ridgeline."""
