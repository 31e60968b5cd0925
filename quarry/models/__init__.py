"""Feature preparation and Spark MLlib models with tabular results."""
