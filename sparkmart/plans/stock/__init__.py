"""Stock levels, stock-outs and replenishment."""
