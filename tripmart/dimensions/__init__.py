"""Jobs that publish and maintain the dimensions."""
