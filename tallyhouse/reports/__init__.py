"""Sales and inventory reports over the star schema."""
