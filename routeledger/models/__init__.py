"""Models that are trained with Spark, saved, and loaded for inference."""
