"""DataFrame-to-DataFrame transformations.

Operators do not reference storage paths; jobs decide what is written and where. Most are lazy. Those that need to
measure or reuse an intermediate table eagerly materialize it to scratch storage.
"""
