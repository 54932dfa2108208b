"""roadlens: road-traffic route analytics on Spark.

Cleans raw vehicle counts, turns them into gap-free hourly series, forecasts
volume with backtested per-route model selection, raises congestion alerts,
detects anomalies, ranks peak and quiet hours, advises load balancing between
routes and evaluates what-if scenarios, for all routes at once.
"""

__version__ = "0.1.0"
