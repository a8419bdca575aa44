"""Business reports on the trips."""
