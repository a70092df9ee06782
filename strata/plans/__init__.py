"""Jobs of the two domains and the reports built on them."""
