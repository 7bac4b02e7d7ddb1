"""Spark-native analytics over snapshots of live air traffic.

Runs list the flights in every map tile, look up each flight's detail record, keep
the raw records (bronze), flatten them into an hour-partitioned flights table
(silver) and answer questions about airlines, aircraft, routes and airports
(gold). Every step is a DataFrame job; nothing passes through the driver.
"""
