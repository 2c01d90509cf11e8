"""Named jobs: each takes (spark, data_dir) and returns the DataFrame it answers."""
