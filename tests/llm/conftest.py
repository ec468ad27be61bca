"""The shared Spark session and folders also serve the tests of the corpus jobs."""
