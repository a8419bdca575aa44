"""Batch jobs that build, load and maintain the fact tables."""
