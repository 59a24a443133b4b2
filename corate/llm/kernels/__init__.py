"""Kernels that the text operators run inside Spark tasks, on a batch or group of rows whose size is already bounded."""
