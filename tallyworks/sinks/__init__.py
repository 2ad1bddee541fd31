"""Output sinks for job results. Each sink commits its writes atomically."""
