"""Source layer for the booking database: table schemas, extracts and INSERT scripts."""
