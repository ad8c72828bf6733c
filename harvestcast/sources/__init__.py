"""Readers and writers: input tables, the raw zone, stored datasets and the model registry."""
