"""Dataset definitions and the lazy transformations that build fact tables from raw trips."""
