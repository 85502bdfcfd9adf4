"""Jobs of the lake: staging tables and the analytical questions over them."""
