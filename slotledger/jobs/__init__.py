"""Batch jobs: each reads stored inputs, runs plans over them and publishes the outputs."""
