"""NumPy and Arrow helpers that run inside Spark tasks, on data whose size Spark has already bounded."""
