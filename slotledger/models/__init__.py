"""Lightweight statistical delivery models, fitted with grouped aggregates over the full history."""
