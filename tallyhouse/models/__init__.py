"""Models fitted to the order lines: segments, return risk, margins and forecasts."""
