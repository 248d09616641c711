"""Learning on readings with Spark MLlib: classifier, station clusters, forecast."""
