"""functions of ridgeline."""
