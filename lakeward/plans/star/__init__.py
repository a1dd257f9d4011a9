"""Star schema: idempotent merges from a denormalized extract, and post-load audits."""
