"""Ready-made jobs: each takes (spark, folder) and returns a DataFrame over the folder's tables."""
