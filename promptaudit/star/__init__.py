"""Build, load, merge and export the star schema."""
