"""Reports and analyses over the lending tables."""
