"""Statistical models of rents, fitted with Spark and small enough to store and apply as columns."""
