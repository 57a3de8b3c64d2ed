"""Classification and clustering models, fitted with Spark on count-weighted feature patterns."""
