"""General-purpose distributed algorithms that stay exact and load-balanced under key skew."""
