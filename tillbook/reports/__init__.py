"""Sales reports: rankings, headline metrics, trends, prices and tax."""
