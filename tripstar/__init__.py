"""tripstar: a travel-booking warehouse on Spark.

Loads flight and hotel bookings with their lookup tables, builds a star
schema with hashed surrogate keys, per-booking and daily facts, Type 2
history for customers and hotels, checks keys and completeness before
publishing, and reports booking volume, revenue and prices over time.
"""
