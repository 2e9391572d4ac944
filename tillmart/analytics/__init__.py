"""Reports built on the star schema: revenue, campaigns, households, products and baskets."""
