"""Column expressions for money, text, dates, map projections and planar geometry."""
