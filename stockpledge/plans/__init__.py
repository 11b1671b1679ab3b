"""End-to-end plans: the two reports, their roll-ups, views and materialised tables."""
