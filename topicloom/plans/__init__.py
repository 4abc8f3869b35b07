"""End-to-end batch jobs. Each reads from a store and publishes its results to it atomically."""
