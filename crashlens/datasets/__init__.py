"""Study datasets, built from report DataFrames regardless of their source."""
