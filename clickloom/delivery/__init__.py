"""Send events to HTTP collectors from Spark tasks and record a receipt for every attempt."""
