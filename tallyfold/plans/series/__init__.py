"""Jobs that build the census series from their source tables and publish them."""
