"""A star-schema warehouse for a hotel chain's bookings, loaded, validated and queried with Spark."""

__version__ = "0.1.0"
