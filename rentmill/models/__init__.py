"""Features and Spark ML models for rents, lettings, market segments and crawler blocking."""
