"""Models trained on odds: win probability, closing prices, price moves, clustering and anomaly detection."""
