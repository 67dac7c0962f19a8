"""Schema definitions for the production tables, the change feed and the star schema."""
