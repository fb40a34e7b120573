"""Models fitted to historical data as alternatives to fixed formulas and thresholds."""
