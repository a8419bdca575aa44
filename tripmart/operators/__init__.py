"""Reusable DataFrame operators designed for large, skewed inputs."""
