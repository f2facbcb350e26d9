"""Supply-chain analytics on Spark: demand, inventory, delay risk, suppliers, freight, segments and baskets."""
