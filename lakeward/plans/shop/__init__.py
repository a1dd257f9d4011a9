"""The shop data lake: customer, product and order tables, with their reports and models."""
