"""Statistical models of for-hire trips."""
