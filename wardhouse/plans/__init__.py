"""Load plans that build the star schema tables from production data and keep them up to date."""
