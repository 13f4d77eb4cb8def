"""The retail jobs, each a function of a Spark session and an input folder."""
