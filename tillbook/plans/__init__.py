"""Build and maintain the warehouse: bronze tables, costed sales, the star schema and merges."""
