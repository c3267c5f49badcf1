"""Features, classifiers, and the jobs that train, validate and apply them."""
