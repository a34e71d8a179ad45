"""plans of ridgeline."""
