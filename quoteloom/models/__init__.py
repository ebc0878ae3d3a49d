"""Market-wide and per-symbol models fitted to the stored quotes."""
