"""Market jobs composed from wattgrid operators."""
