"""Payment transactions: cleaning, monthly aggregation and loading."""
