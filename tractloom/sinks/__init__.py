"""Writers for the map formats."""
