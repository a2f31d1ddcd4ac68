"""DataFrame transformations that build the shop's tables and reports."""
