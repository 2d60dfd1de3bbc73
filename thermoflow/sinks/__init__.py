"""Sinks: console, text files, topics, JDBC tables, hashes and search indexes.

Each sink is split into a payload (a DataFrame of exactly what the store
will hold, which can be checked on its own) and a thin writer.
"""
