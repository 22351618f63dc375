"""Quote analytics: line movement, market pricing and bookmaker comparisons."""
