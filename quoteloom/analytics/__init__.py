"""Market analysis of the stored quotes."""
