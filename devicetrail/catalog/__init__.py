"""Build, update and validate the catalog that maps user agents to devices."""
